-- Headline figures per month.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
g AS (
    SELECT month, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total, CAST(COUNT(*) AS BIGINT) AS n_docs,
           CAST(COUNT(DISTINCT name) AS BIGINT) AS n_members
    FROM ledger GROUP BY month
)
SELECT month, total, n_docs, n_members,
       CASE WHEN n_members = 0 THEN 0.0 ELSE CAST(total AS DOUBLE) / n_members END AS mean_per_member
FROM g
