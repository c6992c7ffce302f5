-- The lines that have all four keys.
-- uses: keyed_lines
SELECT channel, row_id, ta_insert_dt, date_id, customer_surr_id, product_surr_id, geography_id
FROM keyed_lines
WHERE date_id + customer_surr_id + product_surr_id + geography_id IS NOT NULL
