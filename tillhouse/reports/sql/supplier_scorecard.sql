-- The loaded facts by the supplier of their product's dimension row.
-- uses: loaded_facts, dim_product
SELECT p.product_supplier, year(order_date)::INTEGER AS sales_year,
       count(DISTINCT product_surr_id) AS product_count,
       sum(if(quantity > 0, quantity, 0))::BIGINT AS units_sold,
       -sum(if(quantity < 0, quantity, 0))::BIGINT AS units_returned,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount, sum(profit)::DECIMAL(22, 2) AS profit,
       sum(profit) / nullif(sum(sales_amount) FILTER (profit IS NOT NULL), 0) AS margin,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM loaded_facts JOIN dim_product p USING (product_surr_id)
GROUP BY p.product_supplier, sales_year
