-- Product, location and cashier under their warehouse names.
-- uses: union_channels
SELECT product_id, product_name, sub_category AS subcategory_name, category AS category_name,
       product_supplier, geo_market AS market, geo_region AS region, geo_country AS country,
       geo_state AS state, geo_city AS city, geo_postalcode AS postal_code,
       cashier_id, cashier_first_name AS first_name, cashier_last_name AS last_name,
       cashier_email AS email, cashier_phone AS phone
FROM union_channels
