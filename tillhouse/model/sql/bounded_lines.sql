-- The lines whose every value fits the warehouse.
-- uses: typed_lines, line_faults
SELECT * FROM typed_lines ANTI JOIN line_faults USING (line_no)
