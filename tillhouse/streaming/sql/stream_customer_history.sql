-- The customer versions of all lines, without keys.
-- uses: core_customers_scd2
SELECT * EXCLUDE (customer_surr_id, source_system) FROM core_customers_scd2
