-- One version per run of equal observations.
-- uses: customer_observations
SELECT row_number() OVER (ORDER BY customer_id, order_date) AS customer_surr_id, customer_id,
       state.first_name, state.last_name, state.phone, state.segment, order_date AS start_dt,
       lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS end_dt,
       end_dt IS NULL AS is_active, source_system
FROM (
    FROM customer_observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY order_date)
)
