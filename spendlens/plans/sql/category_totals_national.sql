-- Spend per category across all members, with shares of the whole.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
g AS (
    SELECT category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total, CAST(COUNT(*) AS BIGINT) AS n_docs,
           CAST(COUNT(DISTINCT member_id) AS BIGINT) AS n_members
    FROM ledger WHERE category IS NOT NULL GROUP BY category
),
s AS (SELECT *, SUM(total) OVER () AS grand FROM g)
SELECT category, total, n_docs, n_members,
       CASE WHEN grand = 0 THEN NULL ELSE CAST(total AS DOUBLE) / CAST(grand AS DOUBLE) END AS share
FROM s
