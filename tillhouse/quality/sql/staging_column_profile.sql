-- Figures for every text column of both staging tables.
-- uses: staged_fields, staging_columns
WITH cells AS (
    SELECT table_name, unnest(names) AS column_name, unnest(fields) AS text, channel
    FROM staging_columns LEFT JOIN (SELECT fields, channel, channel AS feed FROM staged_fields)
    USING (channel)
), counted AS (
    SELECT *, count(text) OVER (PARTITION BY table_name, column_name, text) AS frequency FROM cells
)
SELECT table_name, column_name,
       (SELECT count(*) FROM staged_fields s WHERE s.channel = counted.channel) AS row_count,
       (SELECT count(*) FROM staged_fields s WHERE s.channel = counted.channel)
           - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length,
       first(text ORDER BY frequency DESC, text) AS top_value, max(frequency) AS top_count
FROM counted
GROUP BY table_name, channel, column_name
