-- The least-squares line of quantity on discount per sub-category.
-- uses: valid_sales, dim_product
SELECT category_name, subcategory_name, count(*) AS line_count,
       regr_intercept(quantity, discount) AS intercept, regr_slope(quantity, discount) AS slope,
       if(count(DISTINCT quantity) > 1, corr(quantity, discount) ** 2, NULL) AS r_squared
FROM valid_sales JOIN dim_product USING (product_id)
WHERE quantity > 0 AND discount BETWEEN 0 AND 1
GROUP BY ALL
HAVING count(*) >= 30 AND count(DISTINCT discount) > 1
