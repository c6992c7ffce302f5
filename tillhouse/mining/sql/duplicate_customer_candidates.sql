-- All pairs of a town and surname, compared by edit distance. DuckDB counts edits in bytes, so each
-- pair's characters are first replaced with one-byte ones.
-- uses: union_channels
WITH people AS (
    SELECT DISTINCT customer_id, geo_country, geo_state, geo_city,
           nullif(lower(trim(customer_last_name, ' ')), '') AS last_name,
           regexp_extract_all(nullif(lower(trim(customer_first_name, ' ')), ''), '(?s).') AS letters
    FROM union_channels
), pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
           [array_to_string([chr(list_position(list_distinct(a.letters || b.letters), letter))
                             FOR letter IN name], '')
            FOR name IN [a.letters, b.letters]] AS names
    FROM people a JOIN people b USING (geo_country, geo_state, geo_city, last_name)
    WHERE a.customer_id < b.customer_id AND a.letters IS NOT NULL AND b.letters IS NOT NULL
)
SELECT customer_a, customer_b, min(levenshtein(names[1], names[2]))::INTEGER AS name_distance
FROM pairs
GROUP BY ALL
HAVING name_distance <= 2
