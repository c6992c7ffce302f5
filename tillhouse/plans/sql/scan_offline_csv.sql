-- The ERP's well-formed records.
-- uses: delivered_offline_rows
SELECT * EXCLUDE (ta_insert_dt) FROM delivered_offline_rows
