-- The rows of the feeds and of the unvalidated star tables.
-- uses: union_channels, dim_date, dim_store, dim_cashier, fct_sales
SELECT 'online' AS table_name, count(*) AS row_count FROM stg_online
UNION ALL SELECT 'offline', count(*) FROM stg_offline
UNION ALL SELECT 'combined', count(*) FROM union_channels
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_cashier', count(*) FROM dim_cashier
UNION ALL SELECT 'fct_sales', count(*) FROM fct_sales
