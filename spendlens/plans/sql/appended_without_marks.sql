-- Rows insert-if-absent alone would append.
WITH {landed_records}
SELECT doc_id, member_id, doc_date, amount, category FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY run_id, member_id, page, pos) AS r FROM norm_expenses
) w WHERE r = 1 AND NOT EXISTS (SELECT 1 FROM expenses e WHERE e.doc_id = w.doc_id)
