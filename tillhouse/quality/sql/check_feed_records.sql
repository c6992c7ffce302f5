-- The malformed records.
-- uses: split_records
SELECT channel, file_name, record_no, reason FROM split_records WHERE reason IS NOT NULL
