-- One profile row per member id over the whole ledger.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
)
SELECT member_id, ANY_VALUE(name) AS name, ANY_VALUE(party) AS party, ANY_VALUE(member_label) AS member_label,
       CAST(COUNT(*) AS BIGINT) AS n_docs, MIN(doc_date) AS first_date, MAX(doc_date) AS last_date,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total,
       CAST(COUNT(*) FILTER (WHERE amount < 0) AS BIGINT) AS n_refunds,
       CAST(COUNT(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS n_null_amounts
FROM ledger GROUP BY member_id
