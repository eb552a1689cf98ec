-- The values offered by each dashboard filter, with their position.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
opts AS (
    SELECT DISTINCT 'month' AS facet, month AS value FROM ledger
    UNION ALL SELECT DISTINCT 'category', category FROM ledger WHERE category IS NOT NULL
    UNION ALL SELECT DISTINCT 'party', party FROM ledger WHERE party IS NOT NULL
    UNION ALL SELECT DISTINCT 'member', member_label FROM ledger WHERE party IS NOT NULL AND member_label IS NOT NULL
)
SELECT facet, value, CAST(ROW_NUMBER() OVER (PARTITION BY facet ORDER BY value) - 1 AS INTEGER) AS position FROM opts
