-- The lines priced more than five times off their product's lower median.
-- uses: sales_lines
WITH priced AS (
    SELECT channel, row_id, order_id, product_id,
           (((sales_amount * 200)::BIGINT + quantity) // (2::BIGINT * quantity) * 0.01)
               ::DECIMAL(12, 2) AS unit_price
    FROM sales_lines
    WHERE quantity > 0 AND sales_amount > 0
), medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price,
           count(*) AS product_lines
    FROM priced
    GROUP BY product_id
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE product_lines >= 10 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)
