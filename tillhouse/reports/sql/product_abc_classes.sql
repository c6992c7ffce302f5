-- Products ranked by sales and classed by the share of those before them.
-- uses: sales_lines
SELECT product_id, sales_amount, row_number() OVER best_first AS sales_rank,
       (sum(sales_amount) OVER best_first)::DECIMAL(22, 2) AS cumulative_sales,
       CASE WHEN cumulative_sales - sales_amount < 0.80 * sum(sales_amount) OVER () THEN 'A'
            WHEN cumulative_sales - sales_amount < 0.95 * sum(sales_amount) OVER () THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (SELECT product_id, sum(sales_amount)::DECIMAL(22, 2) AS sales_amount FROM sales_lines GROUP BY ALL)
WHERE sales_amount > 0
WINDOW best_first AS (ORDER BY sales_amount DESC, product_id)
