-- The history of the lines staged before 2027, compared with that of all lines.
-- uses: bounded_lines, core_customers_scd2
WITH old_lines AS (
    SELECT *, [customer_first_name, customer_last_name, customer_phone, customer_segment] AS state
    FROM bounded_lines
    WHERE ta_insert_dt < '2027-01-01' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), old_observations AS (
    FROM old_lines
    QUALIFY count(*) OVER (PARTITION BY customer_id, order_date)
          = row_number() OVER (PARTITION BY customer_id, order_date ORDER BY arrival, state)
), old_history AS (
    SELECT customer_id, order_date AS start_dt, state AS old_state,
           lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS old_end_dt
    FROM (
        FROM old_observations
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY order_date)
    )
), new_history AS (
    SELECT customer_id, start_dt, [first_name, last_name, phone, segment] AS new_state,
           end_dt AS new_end_dt
    FROM core_customers_scd2
), old_orders AS (
    FROM old_lines
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY arrival, order_date, ship_date, customer_id
    ) = 1
), gains AS (
    SELECT n.customer_id, n.start_dt, count(*) AS gained
    FROM old_orders r
    ASOF JOIN old_history o ON r.customer_id = o.customer_id AND r.order_date >= o.start_dt
    ASOF JOIN new_history n ON r.customer_id = n.customer_id AND r.order_date >= n.start_dt
    WHERE o.start_dt <> n.start_dt
    GROUP BY ALL
)
SELECT customer_id, start_dt,
       CASE WHEN old_state IS NULL THEN 'inserted'
            WHEN new_state IS NULL THEN 'deleted'
            WHEN (old_state, old_end_dt) IS DISTINCT FROM (new_state, new_end_dt) THEN 'updated'
            ELSE 'unchanged'
       END AS change_kind,
       old_end_dt, new_end_dt, coalesce(gained, 0) AS orders_gained
FROM old_history
FULL JOIN new_history USING (customer_id, start_dt)
LEFT JOIN gains USING (customer_id, start_dt)
