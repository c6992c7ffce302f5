-- The distinct delivered rows whose id is neither staged nor in an earlier delivery.
-- uses: delivered_online_rows
SELECT DISTINCT * FROM delivered_online_rows d
WHERE NOT EXISTS (FROM stg_online s WHERE s.row_id = d.row_id)
  AND NOT EXISTS (
      FROM delivered_online_rows e WHERE e.row_id = d.row_id AND e.ta_insert_dt < d.ta_insert_dt
  )
