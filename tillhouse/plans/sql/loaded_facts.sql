-- The lines whose fact passes validation.
-- uses: keyed_lines, loaded_dimension_rows
WITH loaded AS (SELECT table_name || ' ' || key AS member FROM loaded_dimension_rows)
SELECT *
FROM keyed_lines
WHERE year(order_date) BETWEEN 2022 AND 2027 AND NOT bad_number AND length(order_id) <= 50
  AND quantity IS NOT NULL AND sales_amount IS NOT NULL
  AND 'dim_customer ' || customer_surr_id IN (FROM loaded)
  AND 'dim_product ' || product_surr_id IN (FROM loaded)
  AND 'dim_geography ' || geography_id IN (FROM loaded)
  AND (store_id IS NULL OR 'dim_store ' || store_id IN (FROM loaded))
  AND (cashier_id IS NULL OR 'dim_cashier ' || cashier_id IN (FROM loaded))
