-- Each cashier as first seen.
SELECT cashier_id, cashier_first_name AS first_name, cashier_last_name AS last_name,
       cashier_email AS email, cashier_phone AS phone
FROM stg_offline
QUALIFY row_number() OVER (
    PARTITION BY cashier_id
    ORDER BY ta_insert_dt, length(row_id), row_id, first_name, last_name, email, phone
) = 1
