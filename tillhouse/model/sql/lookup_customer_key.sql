-- Each line's customer key.
-- uses: keyed_lines
SELECT channel, row_id, ta_insert_dt, customer_id, customer_surr_id FROM keyed_lines
