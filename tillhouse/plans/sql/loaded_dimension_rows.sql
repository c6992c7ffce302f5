-- The key of every dimension row that passes validation, and how many of its values are null.
-- uses: dim_date, dim_product, dim_customer, dim_geography, dim_store, dim_cashier
WITH candidates(table_name, key, texts, limits) AS (
    SELECT 'dim_date', date_id::VARCHAR, [month_name], [20] FROM dim_date
    UNION ALL
    SELECT 'dim_product', product_surr_id,
           [product_id, product_name, subcategory_name, category_name, product_supplier],
           [50, 255, 100, 100, 150]
    FROM dim_product WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'dim_customer', customer_surr_id, [customer_id, customer_name, segment], [50, 200, 50]
    FROM dim_customer WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'dim_geography', geography_id, [market, region, country, state, city, postal_code],
           [100, 100, 100, 100, 100, 20]
    FROM dim_geography
    UNION ALL
    SELECT 'dim_store', store_id, [store_id, store_address, store_type, store_phone],
           [50, 200, 50, 50]
    FROM dim_store WHERE store_id IS NOT NULL
    UNION ALL
    SELECT 'dim_cashier', cashier_id, [cashier_id, first_name, last_name, email, phone],
           [50, 100, 100, 150, 50]
    FROM dim_cashier WHERE cashier_id IS NOT NULL
)
SELECT table_name, key, len(texts) - list_count(texts) AS null_values
FROM candidates
WHERE len([i FOR i IN range(1, len(texts) + 1) IF length(texts[i]) > limits[i]]) = 0
