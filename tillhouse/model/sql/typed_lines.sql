-- Every line with its staged texts, its typed values, its faults and its place in the arrival order.
-- uses: union_channels
WITH texts AS (
    SELECT * EXCLUDE (order_date, ship_date, sales, quantity, discount, profit, shipping_cost),
           order_date AS order_date_text, ship_date AS ship_date_text, sales AS sales_amount_text,
           quantity AS quantity_text, discount AS discount_text, profit AS profit_text,
           shipping_cost AS shipping_cost_text,
           [nullif(nullif(lower(translate(amount, ',$ ', '.')), ''), 'nan')
            FOR amount IN [sales, profit, shipping_cost]] AS money,
           [if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), text, NULL)
            FOR text IN money || [replace(discount, ',', '.'), quantity]] AS numbers,
           [if(regexp_full_match(text, '\d{1,2}\.\d{1,2}\.\d{4}') AND text NOT LIKE '%0000',
               try_strptime(text, '%d.%m.%Y')::DATE, NULL)
            FOR text IN [order_date, ship_date]] AS dates
    FROM union_channels
), typed AS (
    SELECT *, dates[1] AS order_date, dates[2] AS ship_date,
           try_cast(numbers[1] AS DECIMAL(12, 2)) AS sales_amount,
           try_cast(numbers[2] AS DECIMAL(12, 2)) AS profit,
           try_cast(numbers[3] AS DECIMAL(10, 2)) AS shipping_cost,
           try_cast(numbers[4] AS DECIMAL(5, 2)) AS discount,
           try_cast(numbers[5] AS DECIMAL(38, 20)) AS units,
           if(units = trunc(units), try_cast(units AS INTEGER), NULL) AS quantity,
           try_cast(shipping_cost + sales_amount - profit AS DECIMAL(12, 2)) AS total_cost
    FROM texts
)
SELECT * EXCLUDE (money, numbers, dates, units),
       money[1] IS NOT NULL AND sales_amount IS NULL AS sales_amount_is_bad,
       money[2] IS NOT NULL AND profit IS NULL AS profit_is_bad,
       money[3] IS NOT NULL AND shipping_cost IS NULL AS shipping_cost_is_bad,
       numbers[4] IS NOT NULL AND discount IS NULL AS discount_is_bad,
       numbers[5] IS NOT NULL AND quantity IS NULL AS quantity_is_bad,
       shipping_cost + sales_amount - profit IS NOT NULL AND total_cost IS NULL AS total_cost_is_bad,
       sales_amount_is_bad OR profit_is_bad OR shipping_cost_is_bad
           OR discount_is_bad OR quantity_is_bad OR total_cost_is_bad AS bad_number,
       if(channel = 'Online', 'online_web_store', 'offline_legacy_erp') AS source_system,
       dense_rank() OVER (ORDER BY channel DESC, ta_insert_dt, length(row_id), row_id) AS arrival,
       row_number() OVER () AS line_no
FROM typed
