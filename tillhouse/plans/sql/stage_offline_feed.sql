-- The distinct delivered rows whose id is neither staged nor in an earlier delivery.
-- uses: delivered_offline_rows
SELECT DISTINCT * FROM delivered_offline_rows d
WHERE NOT EXISTS (FROM stg_offline s WHERE s.row_id = d.row_id)
  AND NOT EXISTS (
      FROM delivered_offline_rows e WHERE e.row_id = d.row_id AND e.ta_insert_dt < d.ta_insert_dt
  )
