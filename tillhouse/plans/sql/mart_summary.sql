-- The validated fact, summed up by year and channel.
-- uses: loaded_facts
SELECT year(order_date)::INTEGER AS sales_year, channel, count(*) AS fact_rows,
       count(DISTINCT customer_surr_id) AS customers, count(DISTINCT product_surr_id) AS products,
       count(DISTINCT geography_id) AS locations, count(DISTINCT store_id) AS stores,
       sum(quantity)::BIGINT AS quantity, sum(sales_amount)::DECIMAL(22, 2) AS sales_amount,
       sum(total_cost)::DECIMAL(22, 2) AS total_cost
FROM loaded_facts
GROUP BY ALL
