-- Each line's texts that are too long and numbers that are bad.
-- uses: typed_lines
WITH limits AS (
    SELECT longest, unnest(names) AS column_name
    FROM (VALUES
        (20, ['geo_postalcode']),
        (30, ['device_type', 'payment_method']),
        (50, ['order_id', 'customer_id', 'customer_phone', 'customer_segment', 'product_id',
              'store_id', 'store_type', 'store_phone', 'cashier_id', 'cashier_phone']),
        (100, ['customer_first_name', 'customer_last_name', 'cashier_first_name',
               'cashier_last_name', 'category', 'sub_category',
               'geo_city', 'geo_state', 'geo_country', 'geo_region', 'geo_market']),
        (150, ['product_supplier', 'cashier_email']),
        (200, ['store_address']),
        (255, ['product_name'])
    ) AS listed(longest, names)
), cells AS (
    UNPIVOT (SELECT line_no, COLUMNS(* EXCLUDE line_no)::VARCHAR FROM typed_lines)
    ON COLUMNS(* EXCLUDE line_no) INTO NAME column_name VALUE text
)
SELECT line_no, column_name, 'too_long' AS problem
FROM cells JOIN limits USING (column_name)
WHERE length(text) > longest
UNION ALL
SELECT line_no, replace(column_name, '_is_bad', ''), 'bad_number'
FROM cells
WHERE ends_with(column_name, '_is_bad') AND text = 'true'
