-- Each order date as YYYYMMDD.
-- uses: typed_lines
SELECT channel, row_id, ta_insert_dt, order_date, strftime(order_date, '%Y%m%d')::INTEGER AS date_id
FROM typed_lines
