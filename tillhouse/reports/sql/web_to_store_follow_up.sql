-- Each web order with the customer's first store day in the next thirty days.
-- uses: sales_lines
WITH web AS (
    SELECT order_id, customer_id, order_date, sum(sales_amount)::DECIMAL(22, 2) AS online_sales
    FROM sales_lines WHERE channel = 'Online' GROUP BY ALL
), shop AS (
    SELECT customer_id AS visitor, order_date AS next_store_date,
           sum(sales_amount)::DECIMAL(22, 2) AS store_sales, min(store_id) AS store_id
    FROM sales_lines WHERE channel = 'Offline' GROUP BY ALL
)
SELECT web.*, next_store_date, (next_store_date - order_date)::INTEGER AS days_between,
       store_sales, store_id
FROM web
LEFT JOIN shop ON visitor = customer_id AND next_store_date BETWEEN order_date AND order_date + 30
QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, order_date ORDER BY next_store_date) = 1
