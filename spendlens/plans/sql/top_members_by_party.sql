-- The three biggest spenders within each party.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
g AS (
    SELECT party, name, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total
    FROM ledger WHERE name IS NOT NULL AND party IS NOT NULL GROUP BY party, name
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY party ORDER BY total DESC, name ASC) AS rn FROM g)
SELECT party, CAST(rn AS INTEGER) AS position, name, total FROM r WHERE rn <= 3
