-- The sales fact before validation.
-- uses: keyed_lines
SELECT row_number() OVER (
           ORDER BY arrival, order_id, date_id, customer_surr_id, product_surr_id, geography_id,
                    store_id, cashier_id, quantity, sales_amount, discount, profit, shipping_cost
       ) AS sales_id,
       order_id, date_id, customer_surr_id, product_surr_id, geography_id, store_id, cashier_id,
       channel, quantity, sales_amount, discount, profit, shipping_cost, total_cost
FROM keyed_lines
WHERE date_id IS NOT NULL
