-- Dates as staged and as read.
-- uses: typed_lines
SELECT channel, row_id, ta_insert_dt, order_date_text, order_date, ship_date_text, ship_date
FROM typed_lines
