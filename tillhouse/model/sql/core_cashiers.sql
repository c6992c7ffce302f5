-- Each cashier as first seen in a line that fits the warehouse.
-- uses: bounded_lines
SELECT cashier_id, cashier_first_name AS first_name, cashier_last_name AS last_name,
       cashier_email AS email, cashier_phone AS phone, source_system,
       TIMESTAMP '2028-02-01' AS ta_insert_dt
FROM bounded_lines
WHERE cashier_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cashier_id ORDER BY arrival, first_name, last_name, email, phone
) = 1
