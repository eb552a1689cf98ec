-- Spend per party and category, with the share of the party's categorised spend.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
g AS (
    SELECT party, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total
    FROM ledger WHERE party IS NOT NULL AND category IS NOT NULL GROUP BY party, category
),
s AS (SELECT *, SUM(total) OVER (PARTITION BY party) AS party_total FROM g)
SELECT party, category, total,
       CASE WHEN party_total = 0 THEN NULL ELSE CAST(total AS DOUBLE) / CAST(party_total AS DOUBLE) END AS share
FROM s
