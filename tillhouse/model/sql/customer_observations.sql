-- The last line of each customer and order date.
-- uses: bounded_lines
SELECT customer_id, order_date, source_system,
       {'first_name': customer_first_name, 'last_name': customer_last_name,
        'phone': customer_phone, 'segment': customer_segment} AS state
FROM bounded_lines
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY customer_id, order_date) = row_number() OVER (
    PARTITION BY customer_id, order_date
    ORDER BY arrival, customer_first_name, customer_last_name, customer_phone, customer_segment
)
