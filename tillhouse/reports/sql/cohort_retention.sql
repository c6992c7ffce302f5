-- Each monthly cohort's activity in every later month.
-- uses: sales_lines
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales_lines
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
FROM sales_lines JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
