-- Each text that is too long and each number that is bad.
-- uses: typed_lines, line_faults
SELECT channel, row_id, ta_insert_dt, column_name, problem
FROM typed_lines JOIN line_faults USING (line_no)
