-- Rows built, rejected and loaded.
-- uses: load_row_counts, mart_database_load
SELECT table_name, built.row_count AS rows_built,
       coalesce(built.row_count - loaded.row_count, 0) AS rows_rejected,
       coalesce(loaded.row_count, built.row_count) AS rows_loaded
FROM load_row_counts built LEFT JOIN mart_database_load loaded USING (table_name)
