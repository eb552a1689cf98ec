-- Headline figures of the period.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
agg AS (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total, COUNT(DISTINCT name) AS n_members FROM ledger)
SELECT total, CAST(n_members AS BIGINT) AS n_members,
       CASE WHEN n_members = 0 THEN 0.0 ELSE CAST(total AS DOUBLE) / n_members END AS mean_per_member
FROM agg
