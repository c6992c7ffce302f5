-- Every line counted in the four windows that hold its load time.
-- uses: cleanse_feeds, valid_sales
WITH events AS (
    SELECT channel, ta_insert_dt, true AS staged, order_date IS NULL AS undated, bad_number
    FROM cleanse_feeds
    UNION ALL
    SELECT channel, ta_insert_dt, false, false, false FROM valid_sales
), windows AS (
    SELECT *, floor((ta_insert_dt::DATE - DATE '1970-01-01') / 7)::INTEGER - unnest([0, 1, 2, 3]) AS week
    FROM events
)
SELECT channel, DATE '1970-01-01' + 7 * week AS window_start, count(*) FILTER (staged) AS line_count,
       count(*) FILTER (undated) AS undated_lines, count(*) FILTER (bad_number) AS bad_number_lines,
       line_count - count(*) FILTER (NOT staged) AS unusable_lines,
       unusable_lines / line_count AS unusable_share
FROM windows
GROUP BY channel, week
