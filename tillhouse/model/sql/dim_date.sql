-- The order dates that occur.
-- uses: typed_lines
SELECT DISTINCT strftime(order_date, '%Y%m%d')::INTEGER AS date_id, order_date AS full_date,
       day(order_date)::INTEGER AS day, month(order_date)::INTEGER AS month,
       monthname(order_date) AS month_name, quarter(order_date)::INTEGER AS quarter,
       year(order_date)::INTEGER AS year
FROM typed_lines
WHERE order_date IS NOT NULL
ORDER BY date_id
