-- Order items by their header's year and market and their product's category.
-- uses: order_item_lines, core_orders, core_products, core_geo_hierarchy
SELECT year(order_date)::INTEGER AS sales_year, market AS market_name, category_name,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount, sum(profit)::DECIMAL(22, 2) AS profit
FROM order_item_lines
JOIN core_orders USING (order_id)
JOIN core_products USING (product_id)
LEFT JOIN core_geo_hierarchy ON member_id = address_id AND level_name = 'address'
GROUP BY ALL
