-- The pairs of products that share at least three orders.
-- uses: valid_sales, product_links
WITH purchases AS (
    FROM valid_sales WHERE quantity > 0
), popularity AS (
    SELECT product_id, count(DISTINCT order_id) AS orders FROM purchases GROUP BY ALL
)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both / a.orders AS confidence,
       orders_both * (SELECT count(DISTINCT order_id) FROM purchases) / (a.orders * b.orders) AS lift
FROM product_links
JOIN popularity a ON a.product_id = product_a
JOIN popularity b ON b.product_id = product_b
WHERE product_a < product_b AND orders_both >= 3
