-- Parties by mean spend per spender beside the overall mean per spender.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
p AS (
    SELECT party, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total, COUNT(DISTINCT name) AS n_members
    FROM ledger WHERE party IS NOT NULL GROUP BY party
),
pm AS (SELECT party, CASE WHEN n_members = 0 THEN NULL ELSE CAST(total AS DOUBLE) / n_members END AS mean_per_member FROM p),
nat AS (
    SELECT CASE WHEN COUNT(DISTINCT name) = 0 THEN 0.0
                ELSE CAST(CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS DOUBLE) / COUNT(DISTINCT name) END AS national_mean
    FROM ledger
)
SELECT party, mean_per_member, national_mean, mean_per_member > national_mean AS above,
       CAST(ROW_NUMBER() OVER (ORDER BY mean_per_member DESC NULLS LAST, party ASC) AS INTEGER) AS position
FROM pm CROSS JOIN nat
