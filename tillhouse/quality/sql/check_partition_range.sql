-- The facts dated outside 2022 to 2027.
-- uses: fct_sales
SELECT sales_id, date_id, order_id, channel, sales_amount,
       if(date_id < 20220101, 'before', 'after') AS side
FROM fct_sales
WHERE date_id NOT BETWEEN 20220101 AND 20271231
