-- What became of the lines of each staging load.
-- uses: cleanse_feeds, valid_sales
WITH staged AS (
    SELECT channel, ta_insert_dt, count(*) AS staged_lines,
           count(*) FILTER (order_date IS NULL) AS undated_lines,
           count(*) FILTER (year(order_date) NOT BETWEEN 2022 AND 2027) AS out_of_range_lines
    FROM cleanse_feeds
    GROUP BY ALL
), accepted AS (
    SELECT channel, ta_insert_dt, count(*) AS lines,
           count(*) FILTER (ta_insert_dt::DATE - order_date > 30) AS late,
           max(ta_insert_dt::DATE - order_date)::INTEGER AS max_delay_days,
           sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
    FROM valid_sales
    GROUP BY ALL
)
SELECT staged.*,
       staged_lines - undated_lines - out_of_range_lines - coalesce(lines, 0) AS rejected_lines,
       coalesce(lines, 0) AS accepted_lines, coalesce(late, 0) AS late_lines,
       max_delay_days, sales_amount
FROM staged LEFT JOIN accepted USING (channel, ta_insert_dt)
