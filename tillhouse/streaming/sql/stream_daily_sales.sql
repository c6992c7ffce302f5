-- Totals per order date, channel and market.
-- uses: sales_lines
SELECT order_date, channel, market, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount, sum(profit)::DECIMAL(22, 2) AS profit,
       max(ta_insert_dt) AS last_staged
FROM sales_lines
GROUP BY ALL
