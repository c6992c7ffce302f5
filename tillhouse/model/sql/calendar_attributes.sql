-- Each order date's calendar values.
-- uses: typed_lines, dim_date
SELECT channel, row_id, ta_insert_dt, order_date, day, month, month_name, quarter, year
FROM typed_lines LEFT JOIN dim_date ON order_date = full_date
