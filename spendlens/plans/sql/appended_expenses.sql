-- Rows one load appends.
WITH {landed_records}
SELECT * FROM appended
