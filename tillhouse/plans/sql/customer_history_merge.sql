-- The prior history, continued with the observations after each customer's latest version.
-- uses: customer_observations
WITH current_versions AS (
    SELECT customer_id, start_dt AS order_date,
           struct_pack(first_name, last_name, phone, segment) AS state, false AS observed
    FROM prior_customer_versions
    WHERE is_active
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY start_dt DESC, customer_surr_id DESC
    ) = 1
), timeline AS (
    FROM current_versions
    UNION ALL
    SELECT customer_id, order_date, state, true
    FROM customer_observations o
    WHERE NOT EXISTS (
        FROM prior_customer_versions p
        WHERE p.customer_id = o.customer_id AND p.start_dt >= o.order_date
    )
), starts AS (
    FROM timeline
    QUALIFY observed
        AND state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_surr_id, customer_surr_id AS kept_id, customer_id, first_name, last_name, phone,
       segment, start_dt, if(is_active, coalesce(closed_on, end_dt), end_dt) AS end_dt,
       is_active AND closed_on IS NULL AS is_active
FROM prior_customer_versions
LEFT JOIN (SELECT customer_id, min(order_date) AS closed_on FROM starts GROUP BY ALL)
USING (customer_id)
UNION ALL
SELECT (SELECT coalesce(max(customer_surr_id), 0) FROM prior_customer_versions)
           + row_number() OVER (ORDER BY customer_id, order_date),
       NULL, customer_id, state.first_name, state.last_name, state.phone, state.segment, order_date,
       lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_start,
       next_start IS NULL
FROM starts
