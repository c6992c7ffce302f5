-- Each member's first line, compared with the last line of its newest load.
-- uses: typed_lines
WITH mentions(table_name, natural_id, names, state, ta_insert_dt, arrival) AS (
    SELECT 'dim_product', product_id,
           ['product_name', 'sub_category', 'category', 'product_supplier'],
           [product_name, sub_category, category, product_supplier], ta_insert_dt, arrival
    FROM typed_lines
    UNION ALL
    SELECT 'dim_customer', customer_id,
           ['customer_first_name', 'customer_last_name', 'customer_segment'],
           [customer_first_name, customer_last_name, customer_segment], ta_insert_dt, arrival
    FROM typed_lines
    UNION ALL
    SELECT 'dim_store', store_id, ['store_address', 'store_type', 'store_phone'],
           [store_address, store_type, store_phone], ta_insert_dt, arrival
    FROM typed_lines
    UNION ALL
    SELECT 'dim_cashier', cashier_id,
           ['cashier_first_name', 'cashier_last_name', 'cashier_email', 'cashier_phone'],
           [cashier_first_name, cashier_last_name, cashier_email, cashier_phone],
           ta_insert_dt, arrival
    FROM typed_lines
), cells AS (
    SELECT table_name, natural_id, unnest(names) AS column_name,
           unnest(first(state ORDER BY arrival, state)) AS kept_value,
           unnest(last(state ORDER BY ta_insert_dt, arrival, state)) AS newest_value,
           max(ta_insert_dt) AS last_staged
    FROM mentions
    WHERE natural_id IS NOT NULL
    GROUP BY table_name, natural_id, names
)
SELECT * FROM cells WHERE kept_value IS DISTINCT FROM newest_value
