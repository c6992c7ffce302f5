-- The first line of each product.
-- uses: typed_lines
SELECT product_id, product_name, sub_category, category, product_supplier,
       channel, row_id, ta_insert_dt
FROM typed_lines
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY arrival, product_name, sub_category, category, product_supplier
) = 1
