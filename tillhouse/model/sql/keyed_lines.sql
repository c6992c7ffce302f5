-- Every line with its date key and its three surrogate keys.
-- uses: typed_lines, dim_customer, dim_product, dim_geography
SELECT l.*, strftime(order_date, '%Y%m%d')::INTEGER AS date_id,
       customer_surr_id, product_surr_id, geography_id
FROM typed_lines l
JOIN dim_customer c ON l.customer_id IS NOT DISTINCT FROM c.customer_id
JOIN dim_product p ON l.product_id IS NOT DISTINCT FROM p.product_id
JOIN dim_geography
  ON [geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode]
     IS NOT DISTINCT FROM [market, region, country, state, city, postal_code]
