-- Total cost beside its three parts.
-- uses: typed_lines
SELECT channel, row_id, ta_insert_dt, sales_amount, profit, shipping_cost, total_cost
FROM typed_lines
