-- The order items, without their arbitrary keys.
-- uses: bounded_lines, core_orders, core_products
SELECT order_id, product_id, quantity, sales_amount, discount, profit, shipping_cost, channel, row_id
FROM bounded_lines
SEMI JOIN core_orders USING (order_id)
SEMI JOIN core_products USING (product_id)
WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL
