-- Typed expense rows from expense records.
WITH {landed_records}
SELECT * FROM norm_expenses
