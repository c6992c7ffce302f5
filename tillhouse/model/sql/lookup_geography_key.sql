-- Each line's geography key.
-- uses: keyed_lines
SELECT channel, row_id, ta_insert_dt,
       geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode, geography_id
FROM keyed_lines
