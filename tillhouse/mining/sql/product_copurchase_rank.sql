-- Ten iterations of weighted PageRank over the listed links.
-- uses: product_links
WITH RECURSIVE nodes AS (
    SELECT product_a AS product_id, count(*) AS neighbours, sum(orders_both)::BIGINT AS link_weight,
           count(*) OVER () AS node_count
    FROM product_links
    GROUP BY product_a
), scores AS (
    SELECT product_id, 0 AS iteration, 1 / node_count AS score FROM nodes
    UNION ALL
    SELECT product_b, iteration + 1, 0.15 / node_count + 0.85 * sum(score * orders_both / link_weight)
    FROM scores JOIN nodes USING (product_id) JOIN product_links ON product_a = product_id
    WHERE iteration < 10
    GROUP BY product_b, iteration, node_count
)
SELECT product_id, neighbours, link_weight, score
FROM nodes JOIN scores USING (product_id)
WHERE iteration = 10
