-- Percentiles of the days from order to shipment, without interpolation.
-- uses: sales_lines
WITH groups AS (
    SELECT sales_year, market, channel, count(*) FILTER (days IS NULL) AS unshipped_lines,
           count(*) FILTER (days < 0) AS backdated_lines, count(*) FILTER (days >= 0) AS shipped_lines,
           list(days ORDER BY days) FILTER (days >= 0) AS lags
    FROM (SELECT *, (ship_date - order_date)::INTEGER AS days FROM sales_lines)
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), list_avg(lags) AS mean_days,
       lags[(shipped_lines * 50 + 99) // 100] AS p50_days,
       lags[(shipped_lines * 90 + 99) // 100] AS p90_days,
       lags[(shipped_lines * 99 + 99) // 100] AS p99_days,
       lags[-1] AS max_days
FROM groups
