-- Both staging tables as stored.
SELECT 'stg_online' AS source_table, * FROM stg_online
UNION ALL BY NAME
SELECT 'stg_offline' AS source_table, * FROM stg_offline
