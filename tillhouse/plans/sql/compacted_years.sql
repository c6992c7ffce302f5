-- What each stored year holds, and how many monthly loads brought it.
-- uses: typed_lines
SELECT year(order_date)::INTEGER AS sales_year,
       count(DISTINCT date_trunc('month', ta_insert_dt)) AS loads,
       count(*) AS rows_before, count(*) AS rows_after, 0::BIGINT AS changed_rows,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount, sum(total_cost)::DECIMAL(22, 2) AS total_cost
FROM typed_lines
WHERE year(order_date) BETWEEN 2022 AND 2027
GROUP BY sales_year
