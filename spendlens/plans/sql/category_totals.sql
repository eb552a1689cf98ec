-- Spend per category of each selected member label.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
sel_labels AS (
    SELECT name || ' (' || party || ')' AS label FROM members WHERE member_id IN (990101, 990215, 990377)
),
selected AS (
    SELECT * FROM ledger WHERE party IS NOT NULL AND member_label IN (SELECT label FROM sel_labels)
)
SELECT member_label, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total
FROM selected WHERE category IS NOT NULL GROUP BY member_label, category
