-- Customers by the channels that they used in a year and in the year before.
-- uses: sales_lines
WITH years AS (
    SELECT customer_id, sales_year,
           if(count(DISTINCT channel) = 2, 'both', lower(min(channel)) || '_only') AS mix,
           sum(if(channel = 'Online', sales_amount, 0)) AS online,
           sum(if(channel = 'Offline', sales_amount, 0)) AS offline
    FROM sales_lines
    GROUP BY ALL
)
SELECT y.sales_year, y.mix AS channel_mix, coalesce(p.mix, 'none') AS previous_mix,
       count(*) AS customer_count, sum(y.online)::DECIMAL(22, 2) AS online_sales,
       sum(y.offline)::DECIMAL(22, 2) AS offline_sales
FROM years y LEFT JOIN years p ON p.customer_id = y.customer_id AND p.sales_year = y.sales_year - 1
GROUP BY ALL
