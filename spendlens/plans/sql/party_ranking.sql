-- Parties ranked by total spend.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
p AS (
    SELECT party, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total, CAST(COUNT(DISTINCT name) AS BIGINT) AS n_members
    FROM ledger WHERE party IS NOT NULL GROUP BY party
)
SELECT party, total, n_members,
       CASE WHEN n_members = 0 THEN NULL ELSE CAST(total AS DOUBLE) / n_members END AS mean_per_member,
       CAST(ROW_NUMBER() OVER (ORDER BY total DESC, party ASC) AS INTEGER) AS position
FROM p
