-- The dated lines under each reason for which their fact is rejected.
-- uses: keyed_lines, loaded_dimension_rows
WITH loaded AS (SELECT table_name || ' ' || key AS member FROM loaded_dimension_rows), judged AS (
    SELECT line_no, channel, sales_amount, bad_number,
           order_id IS NULL AS "missing:order_id",
           quantity IS NULL AS "missing:quantity",
           sales_amount IS NULL AS "missing:sales_amount",
           length(order_id) > 50 AS "too_long:order_id",
           length(store_id) > 50 AS "too_long:store_id",
           length(cashier_id) > 50 AS "too_long:cashier_id",
           year(order_date) NOT BETWEEN 2022 AND 2027 AS "out_of_range:date_id",
           'dim_customer ' || customer_surr_id NOT IN (FROM loaded) AS "rejected_parent:dim_customer",
           'dim_product ' || product_surr_id NOT IN (FROM loaded) AS "rejected_parent:dim_product",
           'dim_geography ' || geography_id NOT IN (FROM loaded) AS "rejected_parent:dim_geography",
           'dim_store ' || store_id NOT IN (FROM loaded) AS "rejected_parent:dim_store",
           'dim_cashier ' || cashier_id NOT IN (FROM loaded) AS "rejected_parent:dim_cashier"
    FROM keyed_lines
    WHERE order_date IS NOT NULL
), faults AS (
    SELECT *, count(*) OVER (PARTITION BY line_no) AS reasons
    FROM (
        UNPIVOT judged ON COLUMNS(* EXCLUDE (line_no, channel, sales_amount))
        INTO NAME reason VALUE applies
    )
    WHERE applies
)
SELECT channel, reason, count(*) AS rejected_rows, count(*) FILTER (reasons = 1) AS sole_reason_rows,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount
FROM faults
GROUP BY ALL
