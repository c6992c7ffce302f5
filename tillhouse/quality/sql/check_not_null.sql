-- One row per line and required column that is null.
-- uses: cleanse_feeds
WITH nulls AS (
    SELECT channel, row_id, ta_insert_dt,
           COLUMNS(['order_id', 'order_date', 'customer_id', 'product_id', 'product_name', 'category',
                    'sub_category', 'geo_market', 'geo_region', 'geo_country', 'geo_state',
                    'geo_city', 'quantity', 'sales_amount', 'store_id', 'cashier_id']) IS NULL
    FROM cleanse_feeds
)
SELECT channel, row_id, ta_insert_dt, column_name
FROM (
    UNPIVOT nulls ON COLUMNS(* EXCLUDE (channel, row_id, ta_insert_dt))
    INTO NAME column_name VALUE missing
)
WHERE missing AND (channel = 'Offline' OR column_name NOT IN ('store_id', 'cashier_id'))
