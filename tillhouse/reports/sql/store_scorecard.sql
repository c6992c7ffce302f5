-- Each store's yearly results and its rank among stores of its type.
-- uses: sales_lines, dim_store
SELECT store_id, sales_year, d.store_type, count(DISTINCT order_date) AS trading_days,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT cashier_id) AS cashier_count, sum(sales_amount)::DECIMAL(22, 2) AS sales_amount,
       sum(profit)::DECIMAL(22, 2) AS profit,
       sum(sales_amount) / count(DISTINCT order_id) AS average_order_value,
       count(*) FILTER (quantity < 0) AS return_lines,
       (rank() OVER (
           PARTITION BY d.store_type, sales_year ORDER BY sum(sales_amount) DESC
       ))::INTEGER AS rank_in_type
FROM sales_lines JOIN dim_store d USING (store_id)
GROUP BY store_id, sales_year, d.store_type
