-- Each cashier's discounts beside those of the store's other cashiers.
-- uses: sales_lines
SELECT store_id, cashier_id, count(*) AS line_count,
       count(*) FILTER (discount >= 0.30) AS deep_discount_lines, avg(discount) AS mean_discount,
       (coalesce(sum(count(*)) OVER peers, 0))::BIGINT AS peer_lines,
       sum(sum(discount)) OVER peers / peer_lines AS peer_mean_discount,
       mean_discount / nullif(peer_mean_discount, 0) AS discount_ratio
FROM sales_lines
WHERE store_id IS NOT NULL AND cashier_id IS NOT NULL AND discount BETWEEN 0 AND 1
GROUP BY store_id, cashier_id
WINDOW peers AS (
    PARTITION BY store_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
