-- The facts of each yearly partition.
-- uses: fct_sales
SELECT sales_year::INTEGER AS sales_year, count(sales_id) AS fact_rows,
       min(date_id) AS min_date_id, max(date_id) AS max_date_id,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount, sum(total_cost)::DECIMAL(22, 2) AS total_cost
FROM range(2022, 2028) years(sales_year) LEFT JOIN fct_sales ON date_id // 10000 = sales_year
GROUP BY ALL
