-- Web sales by year, device and payment method.
-- uses: sales_lines
SELECT *, sales_amount / order_count AS average_order_value,
       sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY sales_year), 0) AS share_of_year
FROM (
    SELECT sales_year, device_type, payment_method, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count, count(DISTINCT session_id) AS session_count,
           sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
    FROM sales_lines
    WHERE channel = 'Online'
    GROUP BY ALL
)
