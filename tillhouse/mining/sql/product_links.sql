-- Every ordered pair of products that share an order, and how many they share.
-- uses: valid_sales
WITH members AS (SELECT DISTINCT order_id, product_id FROM valid_sales WHERE quantity > 0)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
