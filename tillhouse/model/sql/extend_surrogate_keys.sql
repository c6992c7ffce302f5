-- Members known before 2027 are numbered first, and the others after them.
-- uses: typed_lines
WITH mentions AS (
    SELECT unnest(['customer', 'product']) AS dimension,
           unnest([customer_id, product_id]) AS natural_id,
           ta_insert_dt >= '2027-01-01' AS is_new, arrival
    FROM typed_lines
), firsts AS (
    FROM mentions
    QUALIFY row_number() OVER (PARTITION BY dimension, natural_id ORDER BY is_new, arrival) = 1
)
SELECT dimension, natural_id,
       row_number() OVER (PARTITION BY dimension ORDER BY is_new, arrival, natural_id) AS surrogate_id,
       is_new
FROM firsts
