-- Totals for every leading part of the location path.
-- uses: sales_lines
WITH places AS (
    SELECT depth, [geo_market, geo_region, geo_country, geo_state, geo_city][:depth] AS path,
           count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           sum(sales_amount)::DECIMAL(22, 2) AS sales_amount, sum(profit)::DECIMAL(22, 2) AS profit
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS depth FROM sales_lines)
    GROUP BY ALL
)
SELECT c.depth, c.path[1] AS market, c.path[2] AS region, c.path[3] AS country, c.path[4] AS state,
       c.path[5] AS city, c.line_count, c.order_count, c.sales_amount, c.profit,
       c.sales_amount / nullif(p.sales_amount, 0) AS share_of_parent
FROM places c
LEFT JOIN places p ON p.depth = c.depth - 1 AND p.path IS NOT DISTINCT FROM c.path[:c.depth - 1]
