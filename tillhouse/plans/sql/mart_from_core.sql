-- Order items by their header's year, channel, customer segment and market, and by category.
-- uses: order_item_lines, core_orders, core_products, core_geo_hierarchy, core_customers_scd2
SELECT year(order_date)::INTEGER AS sales_year, o.channel, segment, market, category_name,
       count(*) AS fact_rows, count(DISTINCT customer_surr_id) AS customer_versions,
       sum(i.sales_amount)::DECIMAL(22, 2) AS sales_amount,
       sum(shipping_cost + i.sales_amount - profit)::DECIMAL(22, 2) AS total_cost
FROM order_item_lines i
JOIN core_orders o USING (order_id)
JOIN core_products USING (product_id)
JOIN core_customers_scd2 USING (customer_surr_id)
LEFT JOIN core_geo_hierarchy ON member_id = address_id AND level_name = 'address'
WHERE year(order_date) BETWEEN 2022 AND 2027
GROUP BY ALL
