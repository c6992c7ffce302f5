-- The valid sales with their year and market.
-- uses: valid_sales
SELECT *, year(order_date)::INTEGER AS sales_year, geo_market AS market FROM valid_sales
