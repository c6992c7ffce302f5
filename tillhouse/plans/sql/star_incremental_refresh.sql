-- Each year's sales, by whether they were staged before September 2027.
-- uses: sales_lines
SELECT sales_year, count(*) FILTER (ta_insert_dt < '2027-09-01') AS rows_before,
       count(*) FILTER (ta_insert_dt >= '2027-09-01') AS rows_added, count(*) AS rows_after,
       count(DISTINCT customer_id) AS customers, sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
FROM sales_lines
GROUP BY ALL
