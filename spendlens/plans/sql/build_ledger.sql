-- The analysis table: expenses joined to members, with label and month.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
)
SELECT * FROM ledger
