-- Each line's customer name.
-- uses: union_channels
SELECT channel, row_id, ta_insert_dt, customer_id,
       concat(customer_first_name, ' ', customer_last_name) AS customer_name
FROM union_channels
