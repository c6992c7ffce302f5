-- Staging after the first delivery, after all, and after the last one's id-less rows came again.
-- uses: union_channels, new_rows_anti_join
WITH span AS (
    SELECT 'Online' AS channel, min(delivered_at) AS earliest, max(delivered_at) AS latest
    FROM online_csv
    UNION ALL
    SELECT 'Offline', min(delivered_at), max(delivered_at) FROM offline_csv
), visible AS (
    SELECT channel, row_id, 1 AS since FROM union_channels
    UNION ALL
    SELECT channel, row_id, if(ta_insert_dt = earliest, 1, 2)
    FROM new_rows_anti_join JOIN span USING (channel)
    UNION ALL
    SELECT channel, row_id, 3
    FROM new_rows_anti_join JOIN span USING (channel)
    WHERE row_id IS NULL AND ta_insert_dt = latest
), phases AS (
    SELECT channel, unnest(['stopped', 'resumed', 'replayed']) AS phase, unnest([1, 2, 3]) AS step
    FROM span
)
SELECT p.channel, phase, count(since) AS staged_rows, count(DISTINCT row_id) AS distinct_row_ids,
       count(since) - count(row_id) AS null_row_ids
FROM phases p LEFT JOIN visible v ON p.channel = v.channel AND since <= step
GROUP BY ALL
