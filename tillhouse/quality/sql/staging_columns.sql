-- The text columns of both staging tables, in order.
SELECT 'stg_online' AS table_name, 'Online' AS channel, list(column_name)[:-2] AS names
FROM (DESCRIBE stg_online)
UNION ALL
SELECT 'stg_offline', 'Offline', list(column_name)[:-2] FROM (DESCRIBE stg_offline)
