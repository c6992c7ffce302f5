-- Each product after its last change, with the time at which it was first inserted.
-- uses: bounded_lines, core_product_hierarchy
WITH subcategories AS (
    FROM core_product_hierarchy WHERE level_name = 'subcategory'
), steps AS (
    SELECT p.*, category_name, subcategory_name, TIMESTAMP '-infinity' AS applied_at
    FROM prior_products p LEFT JOIN subcategories ON member_id = subcategory_id
    UNION ALL BY NAME
    SELECT product_id, product_name, product_supplier, source_system, ta_insert_dt,
           category AS category_name, sub_category AS subcategory_name,
           ta_insert_dt AS ta_update_dt, ta_insert_dt AS applied_at,
           (SELECT min(member_id) FROM subcategories s
            WHERE s.category_name = category AND s.subcategory_name = sub_category) AS subcategory_id
    FROM bounded_lines
    WHERE product_id || product_name || category || sub_category IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, ta_insert_dt
        ORDER BY arrival, product_name, product_supplier, category, sub_category
    ) = 1
), changes AS (
    SELECT * REPLACE (first_value(ta_insert_dt) OVER in_turn AS ta_insert_dt),
           [product_name, product_supplier, category_name, subcategory_name] AS state
    FROM steps
    WINDOW in_turn AS (PARTITION BY product_id ORDER BY applied_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER in_turn
)
SELECT product_id, product_name, product_supplier, subcategory_id, category_name, subcategory_name,
       source_system, ta_insert_dt, ta_update_dt
FROM changes
QUALIFY applied_at = max(applied_at) OVER (PARTITION BY product_id)
