-- Measures at ten places and in their declared types.
-- uses: typed_lines
WITH exact AS (
    SELECT *,
           [if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
               try_cast(text AS DECIMAL(38, 10)), NULL)
            FOR text IN [translate(sales_amount_text, ',$ ', '.'), replace(discount_text, ',', '.'),
                         translate(profit_text, ',$ ', '.'),
                         translate(shipping_cost_text, ',$ ', '.')]] AS stated
    FROM typed_lines
)
SELECT channel, row_id, ta_insert_dt,
       stated[1] AS stated_sales_amount, stated[2] AS stated_discount,
       stated[3] AS stated_profit, stated[4] AS stated_shipping_cost,
       sales_amount, discount, profit, shipping_cost
FROM exact
