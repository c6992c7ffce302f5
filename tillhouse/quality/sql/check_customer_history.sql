-- One row per prior customer version and problem.
WITH ordered AS (
    SELECT *,
           lead(start_dt) OVER (
               PARTITION BY customer_id ORDER BY start_dt, customer_surr_id
           ) AS next_start,
           count(*) FILTER (is_active) OVER (PARTITION BY customer_id) AS active_versions
    FROM prior_customer_versions
), judged AS (
    SELECT *, unnest(['inverted', 'overlap', 'gap', 'flag_mismatch', 'active_count']) AS problem,
           unnest([end_dt <= start_dt,
                   coalesce(end_dt, DATE 'infinity') > next_start,
                   end_dt < next_start,
                   is_active = (end_dt IS NOT NULL),
                   next_start IS NULL AND active_versions <> 1]) AS applies
    FROM ordered
)
SELECT customer_surr_id, problem, customer_id, start_dt FROM judged WHERE applies
