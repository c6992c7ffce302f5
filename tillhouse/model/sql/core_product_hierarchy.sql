-- The prior product groups, and the feeds' new ones numbered above every prior key.
-- uses: bounded_lines
WITH kept AS (
    SELECT 'category' AS level_name, category_name, NULL::VARCHAR AS subcategory_name,
           category_id AS kept_id, NULL::BIGINT AS parent_id
    FROM prior_categories
    UNION ALL
    SELECT 'subcategory', category_name, subcategory_name, subcategory_id, category_id
    FROM prior_subcategories LEFT JOIN prior_categories USING (category_id)
), unknown AS (
    (
        SELECT 'category' AS level_name, category AS category_name, NULL AS subcategory_name
        FROM bounded_lines WHERE category IS NOT NULL
        UNION
        SELECT 'subcategory', category, sub_category
        FROM bounded_lines WHERE category IS NOT NULL AND sub_category IS NOT NULL
    )
    EXCEPT
    SELECT level_name, category_name, subcategory_name FROM kept
), members AS (
    SELECT *, kept_id AS member_id FROM kept
    UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(kept_id), 0) FROM kept)
              + row_number() OVER (ORDER BY level_name, category_name, subcategory_name) AS member_id
    FROM unknown
)
SELECT level_name, category_name, subcategory_name, kept_id, member_id,
       if(kept_id IS NULL AND level_name = 'subcategory',
          min(member_id) FILTER (level_name = 'category') OVER (PARTITION BY category_name),
          parent_id) AS parent_id
FROM members
