-- Each store as first seen.
SELECT store_id, store_address, store_type, store_phone
FROM stg_offline
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY ta_insert_dt, length(row_id), row_id, store_address, store_type, store_phone
) = 1
