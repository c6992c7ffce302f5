-- Valid sales by the first member that the lines staged before 2027 do not have.
-- uses: sales_lines, union_channels
WITH known AS (FROM union_channels WHERE ta_insert_dt < '2027-01-01'), judged AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM known k WHERE k.customer_id = s.customer_id) THEN 'no_customer'
                WHEN NOT EXISTS (FROM known k WHERE k.product_id = s.product_id) THEN 'no_product'
                WHEN NOT EXISTS (
                    FROM known k
                    WHERE [k.geo_market, k.geo_region, k.geo_country, k.geo_state, k.geo_city,
                           k.geo_postalcode] IS NOT DISTINCT FROM
                          [s.geo_market, s.geo_region, s.geo_country, s.geo_state, s.geo_city,
                           s.geo_postalcode]
                ) THEN 'no_geography'
                ELSE 'appended'
           END AS status
    FROM sales_lines s
)
SELECT sales_year, channel, status, count(*) AS line_count,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
FROM judged
GROUP BY ALL
