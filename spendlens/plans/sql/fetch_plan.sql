-- Members each run must fetch, in roster order.
WITH {landed_records}
SELECT * FROM plan
