-- The cleansed lines.
-- uses: typed_lines
SELECT row_id, order_id, order_date, ship_date,
       customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment,
       geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market,
       product_id, category, sub_category, product_name, product_supplier,
       quantity, sales_amount, discount, profit, shipping_cost, total_cost,
       channel, device_type, payment_method, session_id,
       store_type, store_id, store_address, store_phone, store_city, store_state, store_country,
       cashier_id, cashier_first_name, cashier_last_name, cashier_email, cashier_phone,
       ta_insert_dt, bad_number
FROM typed_lines
