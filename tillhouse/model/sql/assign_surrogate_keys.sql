-- All lines numbered in order of arrival.
-- uses: typed_lines
SELECT row_number() OVER (ORDER BY arrival) AS line_no, channel, row_id, ta_insert_dt
FROM typed_lines
