-- Each line's product key.
-- uses: keyed_lines
SELECT channel, row_id, ta_insert_dt, product_id, product_surr_id FROM keyed_lines
