-- Sales by the customer's segment on the order date and today.
-- uses: sales_lines, core_customers_scd2
SELECT sales_year, was.start_dt IS NOT NULL AS has_version, was.segment AS segment_then,
       today.segment AS segment_now, count(*) AS line_count,
       count(DISTINCT s.customer_id) AS customer_count,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
FROM sales_lines s
LEFT JOIN core_customers_scd2 was
  ON was.customer_id = s.customer_id AND order_date >= was.start_dt
 AND order_date < coalesce(was.end_dt, DATE 'infinity')
LEFT JOIN core_customers_scd2 today ON today.customer_id = s.customer_id AND today.is_active
GROUP BY ALL
