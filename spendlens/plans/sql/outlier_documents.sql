-- Selected documents above ten times the period's mean amount per document.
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
),
base AS (SELECT SUM(amount) AS s, COUNT(amount) AS c FROM ledger)
SELECT doc_id, doc_date, name, amount, category
FROM selected, base
WHERE base.c > 0 AND selected.amount * base.c > 10 * base.s
ORDER BY amount DESC, doc_id
