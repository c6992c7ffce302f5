-- The facts from 15 November 2024 until before 15 February 2025.
-- uses: fct_sales
SELECT * FROM fct_sales WHERE date_id >= 20241115 AND date_id < 20250215
