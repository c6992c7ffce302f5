-- Each product as first seen, numbered in that order.
-- uses: typed_lines
SELECT row_number() OVER (ORDER BY arrival, product_id) AS product_surr_id, product_id, product_name,
       sub_category AS subcategory_name, category AS category_name, product_supplier
FROM (
    FROM typed_lines
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY arrival, product_name, sub_category, category, product_supplier
    ) = 1
)
