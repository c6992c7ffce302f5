-- Each delivery's well-formed records without repeats.
-- uses: delivered_online_rows, delivered_offline_rows
SELECT DISTINCT 'online_csv' AS source_table, * FROM delivered_online_rows
UNION ALL BY NAME
SELECT DISTINCT 'offline_csv' AS source_table, * FROM delivered_offline_rows
