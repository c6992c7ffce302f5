-- Quantities as staged and as read.
-- uses: typed_lines
SELECT channel, row_id, ta_insert_dt, quantity_text, quantity, quantity_is_bad FROM typed_lines
