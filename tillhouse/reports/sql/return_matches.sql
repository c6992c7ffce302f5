-- Every return beside all sales that it could reverse, of which the best stays.
-- uses: valid_sales
WITH returns AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, channel, row_id, order_id, customer_id, product_id,
           order_date, quantity, sales_amount
    FROM valid_sales WHERE quantity < 0
), candidates AS (
    SELECT line_no, s.order_id AS sale_order_id, s.order_date AS sale_date,
           if(slip.receipt_order_id IS NULL, 'customer', 'receipt') AS matched_by
    FROM returns r
    JOIN valid_sales s ON s.product_id = r.product_id AND s.order_date <= r.order_date
    LEFT JOIN return_slips slip
      ON slip.channel = r.channel AND slip.order_id = r.order_id
     AND slip.product_id = r.product_id AND slip.receipt_order_id = s.order_id
    WHERE s.quantity > 0 AND (slip.receipt_order_id IS NOT NULL OR s.customer_id = r.customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY line_no ORDER BY matched_by DESC, sale_date DESC, sale_order_id) = 1
), matched AS (
    SELECT r.* EXCLUDE (line_no), coalesce(c.matched_by, 'none') AS matched_by, sale_order_id,
           sale_date, date_trunc('month', coalesce(sale_date, order_date))::DATE AS booked_month
    FROM returns r LEFT JOIN candidates c USING (line_no)
), net AS (
    SELECT booked_month, sum(sales_amount)::DECIMAL(22, 2) AS month_net_sales
    FROM (
        SELECT booked_month, sales_amount FROM matched
        UNION ALL
        SELECT date_trunc('month', order_date)::DATE, sales_amount FROM valid_sales WHERE quantity >= 0
    )
    GROUP BY ALL
)
SELECT matched.*, month_net_sales FROM matched JOIN net USING (booked_month)
