-- The keys with more than one candidate row.
-- uses: typed_lines
WITH mentions(target, key_value, candidate) AS (
    SELECT 'stg_' || lower(channel), row_id, [line_no::VARCHAR] FROM typed_lines
    UNION ALL
    SELECT 'product', product_id, [product_name, product_supplier, category, sub_category]
    FROM typed_lines
    UNION ALL
    SELECT 'store', store_id, [store_address, store_type, store_phone] FROM typed_lines
    UNION ALL
    SELECT 'cashier', cashier_id,
           [cashier_first_name, cashier_last_name, cashier_email, cashier_phone]
    FROM typed_lines
    UNION ALL
    SELECT 'order', order_id, [channel, customer_id, order_date::VARCHAR, ship_date::VARCHAR]
    FROM typed_lines
)
SELECT target, key_value, count(DISTINCT candidate) AS candidates, count(*) AS line_count
FROM mentions
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING candidates > 1
