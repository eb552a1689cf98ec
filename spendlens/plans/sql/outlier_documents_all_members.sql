-- Every period document above ten times the period's mean amount per document.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
base AS (SELECT SUM(amount) AS s, COUNT(amount) AS c FROM ledger)
SELECT doc_id, member_id, name, party, doc_date, amount, category,
       CAST(amount AS DOUBLE) / (CAST(base.s AS DOUBLE) / base.c) AS ratio
FROM ledger, base
WHERE base.c > 0 AND ledger.amount * base.c > 10 * base.s
