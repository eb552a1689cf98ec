-- Spend per month and category.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
)
SELECT month, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total, CAST(COUNT(*) AS BIGINT) AS n_docs
FROM ledger WHERE category IS NOT NULL GROUP BY month, category
