-- Amounts as staged and as read.
-- uses: typed_lines
SELECT channel, row_id, ta_insert_dt,
       sales_amount_text, sales_amount, sales_amount_is_bad,
       profit_text, profit, profit_is_bad,
       shipping_cost_text, shipping_cost, shipping_cost_is_bad
FROM typed_lines
