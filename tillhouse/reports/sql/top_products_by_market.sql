-- The ten best-selling products of each year and market.
-- uses: sales_lines, dim_product
SELECT sales_year, market,
       (row_number() OVER (
           PARTITION BY sales_year, market ORDER BY sales_amount DESC, product_id
       ))::INTEGER AS sales_rank,
       product_id, product_name, category_name, sales_amount, quantity
FROM (
    SELECT sales_year, market, product_id, sum(sales_amount)::DECIMAL(22, 2) AS sales_amount,
           sum(quantity)::BIGINT AS quantity
    FROM sales_lines
    GROUP BY ALL
)
JOIN dim_product USING (product_id)
QUALIFY sales_rank <= 10
