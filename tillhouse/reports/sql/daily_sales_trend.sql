-- Every day of every market, with its trailing and year-to-date totals.
-- uses: sales_lines
WITH calendar AS (
    SELECT market, unnest(range(DATE '2022-01-01', DATE '2028-01-01', INTERVAL 1 DAY))::DATE AS sales_date
    FROM (SELECT DISTINCT market FROM sales_lines)
), days AS (
    SELECT c.market, sales_date, count(order_date) AS line_count,
           coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS sales_amount
    FROM calendar c
    LEFT JOIN sales_lines s ON c.market IS NOT DISTINCT FROM s.market AND sales_date = order_date
    GROUP BY ALL
)
SELECT *,
       (sum(sales_amount) OVER (
           PARTITION BY market ORDER BY sales_date RANGE INTERVAL 27 DAYS PRECEDING
       ))::DECIMAL(22, 2) AS trailing_28_days,
       (sum(sales_amount) OVER (
           PARTITION BY market, year(sales_date) ORDER BY sales_date
       ))::DECIMAL(22, 2) AS year_to_date
FROM days
