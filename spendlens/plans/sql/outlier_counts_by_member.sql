-- Per member, documents above ten times the period's mean amount per document.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
base AS (SELECT SUM(amount) AS s, COUNT(amount) AS c FROM ledger),
f AS (SELECT ledger.*, COALESCE(base.c > 0 AND ledger.amount * base.c > 10 * base.s, FALSE) AS is_outlier FROM ledger, base)
SELECT member_id, ANY_VALUE(name) AS name, ANY_VALUE(party) AS party, CAST(COUNT(*) AS BIGINT) AS n_docs,
       CAST(COUNT(*) FILTER (WHERE is_outlier) AS BIGINT) AS n_outliers,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_outlier), 0) AS DECIMAL(38,2)) AS outlier_total
FROM f GROUP BY member_id
