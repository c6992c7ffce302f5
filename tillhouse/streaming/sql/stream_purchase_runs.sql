-- A new run starts after more than fourteen days without an order.
-- uses: valid_sales
WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM valid_sales
), runs AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY customer_id ORDER BY order_date) AS run_no
    FROM gaps
)
SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date, count(*) AS line_count,
       count(*) FILTER (channel = 'Online') AS online_lines,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
FROM runs
GROUP BY customer_id, run_no
