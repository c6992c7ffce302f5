-- The cleansed lines that can stand as sales.
-- uses: cleanse_feeds
SELECT * EXCLUDE (bad_number)
FROM cleanse_feeds
WHERE year(order_date) BETWEEN 2022 AND 2027 AND NOT bad_number
  AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity IS NOT NULL AND sales_amount IS NOT NULL
