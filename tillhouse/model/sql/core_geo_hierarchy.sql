-- Every path from a market downwards, numbered by level and then by path.
-- uses: bounded_lines
WITH mentions AS (
    SELECT [geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode] AS whole,
           unnest(range(1, 7)) AS depth, source_system
    FROM bounded_lines
), members AS (
    SELECT depth, whole[:depth] AS path, max(source_system) AS source_system,
           row_number() OVER (ORDER BY depth, path) AS member_id
    FROM mentions
    WHERE list_count(whole[:least(depth, 5)]) = least(depth, 5)
    GROUP BY depth, path
)
SELECT ['market', 'region', 'country', 'state', 'city', 'address'][m.depth] AS level_name,
       m.path[1] AS market, m.path[2] AS region, m.path[3] AS country, m.path[4] AS state,
       m.path[5] AS city, m.path[6] AS postal_code, m.member_id, parent.member_id AS parent_id,
       if(m.depth = 1, m.source_system, NULL) AS source_system
FROM members m
LEFT JOIN members parent ON parent.path = m.path[:m.depth - 1]
