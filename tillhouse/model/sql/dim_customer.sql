-- Each customer as first seen, numbered in that order.
-- uses: typed_lines
SELECT row_number() OVER (ORDER BY arrival, customer_id) AS customer_surr_id, customer_id,
       concat(customer_first_name, ' ', customer_last_name) AS customer_name,
       customer_segment AS segment
FROM (
    FROM typed_lines
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY arrival, customer_first_name, customer_last_name, customer_segment
    ) = 1
)
