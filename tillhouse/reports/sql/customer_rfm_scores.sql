-- Scores by the share of customers who do strictly worse.
-- uses: sales_lines
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
    FROM sales_lines
    GROUP BY customer_id
)
