-- The values that hold at least 1% of their column's filled rows.
-- uses: union_channels
SELECT column_name, key_value, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS filled_lines,
       count(*) AS estimated_lines
FROM (
    UNPIVOT union_channels ON customer_id, product_id, store_id, order_id
    INTO NAME column_name VALUE key_value
)
GROUP BY column_name, key_value
QUALIFY estimated_lines * 100 >= filled_lines
