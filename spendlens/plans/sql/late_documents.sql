-- Codes dropped by the mark and never stored.
WITH {landed_records}
, firsts AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY run_id, member_id, page, pos) AS r FROM norm_expenses) WHERE r = 1
)
SELECT f.doc_id, f.member_id, f.doc_date, f.amount, f.category, m.mark, CAST(m.mark - f.doc_date AS INTEGER) AS days_late
FROM firsts f LEFT JOIN marks m ON f.member_id = m.member_id
WHERE NOT EXISTS (SELECT 1 FROM expenses e WHERE e.doc_id = f.doc_id)
  AND NOT EXISTS (SELECT 1 FROM appended a WHERE a.doc_id = f.doc_id)
