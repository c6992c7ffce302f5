-- Totals for every subset of category, segment and channel.
-- uses: sales_lines, dim_product, dim_customer
SELECT grouping(category_name, segment, channel)::INTEGER AS totalled, category_name, segment, channel,
       count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS quantity, sum(sales_amount)::DECIMAL(22, 2) AS sales_amount,
       sum(profit)::DECIMAL(22, 2) AS profit
FROM sales_lines JOIN dim_product USING (product_id) JOIN dim_customer USING (customer_id)
GROUP BY CUBE (category_name, segment, channel)
HAVING count(*) > 0
