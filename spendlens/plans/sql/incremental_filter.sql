-- Incoming rows after their member's mark.
WITH {landed_records}
SELECT * FROM kept_expenses
