-- Discounts as staged and as read.
-- uses: typed_lines
SELECT channel, row_id, ta_insert_dt, discount_text, discount, discount_is_bad FROM typed_lines
