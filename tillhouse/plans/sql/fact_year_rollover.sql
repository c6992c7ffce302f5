-- The place of each year's facts while 2022 to 2027 are live, and once 2023 to 2028 are.
-- uses: fct_sales
SELECT phase,
       CASE WHEN phase = 'after' AND sales_year = 2022 THEN 'archive'
            WHEN sales_year BETWEEN 2022 AND if(phase = 'after', 2028, 2027) THEN 'live'
            ELSE 'quarantine' END AS place,
       sales_year, count(*) AS fact_rows, min(sales_id) AS min_sales_id,
       max(sales_id) AS max_sales_id, sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
FROM (SELECT *, date_id // 10000 AS sales_year, unnest(['before', 'after']) AS phase FROM fct_sales)
GROUP BY ALL
