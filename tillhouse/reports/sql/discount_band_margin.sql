-- Margin per sub-category and depth of discount.
-- uses: sales_lines, dim_product
SELECT category_name, subcategory_name,
       CASE WHEN discount = 0 THEN 'none'
            WHEN discount BETWEEN 0 AND 0.15 THEN 'light'
            WHEN discount BETWEEN 0 AND 0.30 THEN 'medium'
            WHEN discount BETWEEN 0 AND 1 THEN 'deep'
            ELSE 'unknown'
       END AS discount_band,
       count(*) AS line_count, count(*) FILTER (quantity > 0 AND profit < 0) AS loss_lines,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount, sum(profit)::DECIMAL(22, 2) AS profit,
       sum(profit) / nullif(sum(sales_amount) FILTER (profit IS NOT NULL), 0) AS margin
FROM sales_lines JOIN dim_product USING (product_id)
GROUP BY ALL
