-- The first complete line of each order, with its customer version and address.
-- uses: bounded_lines, core_customers_scd2, core_geo_hierarchy
WITH headers AS (
    FROM bounded_lines
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY arrival, order_date, ship_date, customer_id, store_id, cashier_id,
                 device_type, payment_method,
                 geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode
    ) = 1
)
SELECT order_id, h.customer_id, start_dt AS customer_start_dt, customer_surr_id, order_date,
       ship_date, channel, store_id, cashier_id, device_type, payment_method,
       member_id AS address_id, member_id IS NOT NULL AS has_address, h.source_system
FROM headers h
JOIN core_customers_scd2 v
  ON h.customer_id = v.customer_id AND order_date >= start_dt
 AND order_date < coalesce(end_dt, DATE 'infinity')
LEFT JOIN (FROM core_geo_hierarchy WHERE level_name = 'address')
  ON [geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode]
     IS NOT DISTINCT FROM [market, region, country, state, city, postal_code]
