-- A colour slot per category of the whole ledger.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
c AS (SELECT DISTINCT category FROM ledger WHERE category IS NOT NULL),
p AS (SELECT category, CAST(ROW_NUMBER() OVER (ORDER BY category) - 1 AS INTEGER) AS position FROM c)
SELECT category, position, CAST(CASE WHEN category = 'Outros' THEN -1 ELSE position % 26 END AS INTEGER) AS slot FROM p
