-- The well-formed records with one load time.
-- uses: split_records
SELECT channel, fields[1] AS row_id, TIMESTAMP '2028-02-01' AS ta_insert_dt, file_name, record_no
FROM split_records
WHERE reason IS NULL
