-- Frequent sets grown one item at a time, each with the orders that hold it.
-- uses: valid_sales
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category || '/' || sub_category AS item,
           count(DISTINCT order_id) OVER () AS all_baskets
    FROM valid_sales
    WHERE quantity > 0 AND category IS NOT NULL AND sub_category IS NOT NULL
), holders AS (
    SELECT order_id, [item] AS items, all_baskets FROM members
    UNION ALL
    SELECT order_id, list_append(items, item), h.all_baskets
    FROM holders h JOIN members USING (order_id)
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY h.items, item) >= greatest(5, 0.002 * h.all_baskets)
)
SELECT array_to_string(items, '|') AS item_set, len(items)::INTEGER AS set_size,
       count(*) AS basket_count, count(*) / all_baskets AS support
FROM holders
WHERE len(items) > 1
GROUP BY items, all_baskets
