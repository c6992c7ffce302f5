-- Yearly totals of customer 7, product 7, location 7 and the shops.
-- uses: fct_sales
SELECT lookup_column, (date_id // 10000)::INTEGER AS sales_year, count(*) AS fact_rows,
       min(sales_id) AS min_sales_id, max(sales_id) AS max_sales_id,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
FROM (
    SELECT *,
           unnest(['customer_surr_id', 'product_surr_id', 'geography_id', 'channel']) AS lookup_column,
           unnest([customer_surr_id = 7, product_surr_id = 7, geography_id = 7,
                   channel = 'Offline']) AS found
    FROM fct_sales
)
WHERE found AND date_id BETWEEN 20220101 AND 20271231
GROUP BY ALL
