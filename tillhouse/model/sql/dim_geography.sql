-- Each distinct location, numbered by first appearance.
-- uses: typed_lines
SELECT row_number() OVER (
           ORDER BY min(arrival),
                    geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode
       ) AS geography_id,
       geo_market AS market, geo_region AS region, geo_country AS country, geo_state AS state,
       geo_city AS city, geo_postalcode AS postal_code
FROM typed_lines
GROUP BY geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode
