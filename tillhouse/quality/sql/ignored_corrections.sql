-- Each record compared with every staged row of its id.
-- uses: split_records, staged_fields, staging_columns
WITH compared AS (
    SELECT r.channel, file_name, record_no, r.fields[1] AS row_id, names,
           [names[i] FOR i IN range(1, len(names) + 1)
            IF r.fields[i] IS NOT DISTINCT FROM s.fields[i]] AS agreeing
    FROM split_records r
    JOIN staged_fields s ON r.channel = s.channel AND r.fields[1] = s.fields[1]
    JOIN staging_columns c ON r.channel = c.channel
    WHERE reason IS NULL
), edited AS (
    SELECT channel, file_name, record_no, row_id, names, count(*) AS staged_rows,
           flatten(list(agreeing)) AS ever_agreeing
    FROM compared
    GROUP BY ALL
    HAVING max(len(agreeing)) < len(names)
)
SELECT channel, file_name, record_no, row_id, staged_rows,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN ever_agreeing], ','), '')
           AS changed_columns
FROM edited
