-- The web store's well-formed records.
-- uses: delivered_online_rows
SELECT * EXCLUDE (ta_insert_dt) FROM delivered_online_rows
