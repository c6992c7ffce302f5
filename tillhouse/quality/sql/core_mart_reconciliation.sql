-- The orders on which order items and loaded facts disagree.
-- uses: order_item_lines, loaded_facts
SELECT order_id,
       CASE WHEN mart.lines IS NULL THEN 'core_only'
            WHEN core.lines IS NULL THEN 'mart_only'
            ELSE 'differs'
       END AS status,
       coalesce(core.lines, 0) AS core_lines, coalesce(mart.lines, 0) AS mart_lines,
       core.sales::DECIMAL(22, 2) AS core_sales, mart.sales::DECIMAL(22, 2) AS mart_sales
FROM (
    SELECT order_id, count(*) AS lines, sum(sales_amount) AS sales FROM order_item_lines GROUP BY ALL
) core
FULL JOIN (
    SELECT order_id, count(*) AS lines, sum(sales_amount) AS sales FROM loaded_facts GROUP BY ALL
) mart USING (order_id)
WHERE (core.lines, core.sales) IS DISTINCT FROM (mart.lines, mart.sales)
