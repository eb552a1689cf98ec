-- Every spender group of the period ranked by total.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
g AS (
    SELECT name, party, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total, CAST(COUNT(*) AS BIGINT) AS n_docs
    FROM ledger WHERE name IS NOT NULL AND party IS NOT NULL GROUP BY name, party
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, name ASC, party ASC) AS BIGINT) AS position, name, party, total, n_docs FROM g
