-- Each product as its latest load first describes it.
-- uses: typed_lines
SELECT product_id, product_name, product_supplier, category, sub_category,
       min(ta_insert_dt) OVER (PARTITION BY product_id) AS first_staged, ta_insert_dt AS last_staged
FROM typed_lines
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY ta_insert_dt DESC, arrival, product_name, product_supplier, category, sub_category
) = 1
