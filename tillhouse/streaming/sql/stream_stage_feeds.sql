-- What became of the records of each delivery.
-- uses: split_records, new_rows_anti_join
WITH deliveries AS (
    SELECT 'Online' AS channel, delivered_at FROM online_csv
    UNION
    SELECT 'Offline', delivered_at FROM offline_csv
), events AS (
    FROM deliveries
    UNION ALL BY NAME
    SELECT channel, delivered_at, record_no, reason FROM split_records
    UNION ALL BY NAME
    SELECT channel, ta_insert_dt AS delivered_at, ta_insert_dt, row_id FROM new_rows_anti_join
)
SELECT channel, delivered_at, count(record_no) AS data_records, count(reason) AS malformed_records,
       count(ta_insert_dt) AS appended_rows, appended_rows - count(row_id) AS appended_without_id,
       data_records - malformed_records - appended_rows AS skipped_records
FROM events
GROUP BY channel, delivered_at
