-- Each account with the smallest account that shared phones lead to.
-- uses: union_channels
WITH RECURSIVE phones AS (
    SELECT DISTINCT customer_id, regexp_replace(customer_phone, '[^0-9]', '', 'g') AS digits
    FROM union_channels
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM phones a JOIN phones b USING (digits)
    WHERE length(digits) >= 7 AND digits <> repeat(digits[1], length(digits))
), reach AS (
    SELECT customer_id, customer_id AS reached FROM phones
    UNION
    SELECT customer_id, other FROM reach JOIN links ON reached = one
)
SELECT customer_id, min(reached) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reach
GROUP BY customer_id
