-- One row per appended line and dimension that lacks its member.
-- uses: new_rows_anti_join, dim_date, dim_customer, dim_product, dim_geography, dim_store, dim_cashier
WITH children AS (
    SELECT *, if(regexp_full_match(order_date, '\d{1,2}\.\d{1,2}\.\d{4}')
                 AND order_date NOT LIKE '%0000',
                 try_strptime(order_date, '%d.%m.%Y')::DATE, NULL) AS full_date
    FROM new_rows_anti_join
)
SELECT channel, row_id, ta_insert_dt, 'dim_date' AS parent_table
FROM children ANTI JOIN dim_date USING (full_date) WHERE full_date IS NOT NULL
UNION ALL
SELECT channel, row_id, ta_insert_dt, 'dim_customer'
FROM children ANTI JOIN dim_customer USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT channel, row_id, ta_insert_dt, 'dim_product'
FROM children ANTI JOIN dim_product USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT channel, row_id, ta_insert_dt, 'dim_store'
FROM children ANTI JOIN dim_store USING (store_id) WHERE store_id IS NOT NULL
UNION ALL
SELECT channel, row_id, ta_insert_dt, 'dim_cashier'
FROM children ANTI JOIN dim_cashier USING (cashier_id) WHERE cashier_id IS NOT NULL
UNION ALL
SELECT channel, row_id, ta_insert_dt, 'dim_geography'
FROM children ANTI JOIN dim_geography
  ON [geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode]
     IS NOT DISTINCT FROM [market, region, country, state, city, postal_code]
