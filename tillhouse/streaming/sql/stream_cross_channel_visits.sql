-- Web order days and store days of one customer that lie at most a week apart.
-- uses: valid_sales
SELECT DISTINCT customer_id, web.order_date AS online_date, shop.order_date AS store_date,
       (shop.order_date - web.order_date)::INTEGER AS days_between
FROM (SELECT DISTINCT customer_id, order_date FROM valid_sales WHERE channel = 'Online') web
JOIN (SELECT DISTINCT customer_id, order_date FROM valid_sales WHERE channel = 'Offline') shop
USING (customer_id)
WHERE shop.order_date - web.order_date BETWEEN 0 AND 7
