-- Every data record of both feeds with its list of fields and, if it is malformed, a reason.
WITH records AS (
    SELECT *, 'Online' AS channel, 29 AS width FROM online_csv
    UNION ALL
    SELECT *, 'Offline', 38 FROM offline_csv
)
SELECT channel, file_name, record_no, delivered_at,
       regexp_extract_all(record_text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS written,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
        FOR field IN written] AS fields,
       CASE WHEN len(fields) <> width OR array_to_string(written, ';') <> record_text
            THEN 'field_count'
            WHEN length(fields[1]) > 20 OR list_max([length(field) FOR field IN fields]) > 1000
            THEN 'too_long'
       END AS reason
FROM records
WHERE record_no <> 1
