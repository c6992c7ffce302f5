-- Monthly totals per channel, beside those of a year earlier.
-- uses: sales_lines
WITH months AS (
    SELECT sales_year, month(order_date)::INTEGER AS sales_month, channel, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
           sum(quantity)::BIGINT AS quantity, sum(sales_amount)::DECIMAL(22, 2) AS sales_amount,
           sum(profit)::DECIMAL(22, 2) AS profit, sum(total_cost)::DECIMAL(22, 2) AS total_cost,
           sum(profit) / nullif(sum(sales_amount) FILTER (profit IS NOT NULL), 0) AS margin
    FROM sales_lines
    GROUP BY ALL
)
SELECT m.*, p.sales_amount AS prior_year_sales,
       (m.sales_amount - p.sales_amount) / nullif(p.sales_amount, 0) AS growth
FROM months m
LEFT JOIN months p
  ON p.channel = m.channel AND p.sales_month = m.sales_month AND p.sales_year = m.sales_year - 1
