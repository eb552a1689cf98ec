-- Member rows from roster records.
WITH {landed_records}
SELECT * FROM norm_members
