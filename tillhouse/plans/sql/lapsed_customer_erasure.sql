-- The personal values of customers last staged before 2025, and of all others, table by table.
-- uses: union_channels, dim_customer, core_customers_scd2
WITH lapsed AS (
    SELECT customer_id AS lapsed_id FROM union_channels
    GROUP BY ALL HAVING max(ta_insert_dt) < TIMESTAMP '2025-01-01'
), personal AS (
    SELECT 'stg_' || lower(channel) AS table_name, customer_id,
           list_count([customer_first_name, customer_last_name, customer_phone]) AS known
    FROM union_channels
    UNION ALL SELECT 'dim_customer', customer_id, list_count([customer_name]) FROM dim_customer
    UNION ALL SELECT 'core_customers_scd2', customer_id, list_count([first_name, last_name, phone])
    FROM core_customers_scd2
    UNION ALL
    SELECT unnest(['stg_online', 'stg_offline', 'dim_customer', 'core_customers_scd2']), NULL, NULL
)
SELECT table_name, count(known) AS row_count, count(lapsed_id) AS lapsed_rows,
       count(DISTINCT lapsed_id) AS lapsed_customers,
       coalesce(sum(known) FILTER (lapsed_id IS NOT NULL), 0)::BIGINT AS erased_values,
       coalesce(sum(known) FILTER (lapsed_id IS NULL), 0)::BIGINT AS remaining_values
FROM personal LEFT JOIN lapsed ON lapsed_id = customer_id
GROUP BY table_name
