-- Each store as first seen, with the lowest address of its town.
-- uses: bounded_lines, core_geo_hierarchy
WITH firsts AS (
    FROM bounded_lines
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY arrival, store_type, store_phone, store_city, store_state, store_country
    ) = 1
)
SELECT store_id, store_type, store_phone, min(member_id) AS address_id,
       count(member_id) > 0 AS has_address, firsts.source_system
FROM firsts
LEFT JOIN core_geo_hierarchy
  ON level_name = 'address' AND city = store_city AND state = store_state AND country = store_country
GROUP BY ALL
