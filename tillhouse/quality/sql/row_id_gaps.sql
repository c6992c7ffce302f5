-- The runs of absent line numbers.
-- uses: union_channels
SELECT channel, number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY channel ORDER BY number) - 1 AS last_missing,
       last_missing - number AS missing_count
FROM (
    SELECT DISTINCT channel, row_id::BIGINT AS number
    FROM union_channels
    WHERE regexp_full_match(row_id, '[0-9]{1,18}')
)
QUALIFY missing_count > 0
