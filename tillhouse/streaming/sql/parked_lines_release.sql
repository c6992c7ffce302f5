-- With current dimensions, every valid sale is a fact.
-- uses: sales_lines
SELECT sales_year, channel, 'appended' AS status, count(*) AS line_count,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
FROM sales_lines
GROUP BY ALL
