-- The expense store after one load of every landed page.
WITH {landed_records}
SELECT doc_id, member_id, doc_date, amount, category FROM expenses UNION ALL SELECT * FROM appended
