-- Pages, records and stop reason per fetch sequence.
WITH {landed_records}
SELECT * FROM report
