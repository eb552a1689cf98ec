-- Every period document with both money display formats.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
)
SELECT *,
       CASE WHEN amount IS NULL THEN NULL ELSE 'R$ ' || CAST(amount AS VARCHAR) END AS amount_text,
       CASE WHEN amount IS NULL THEN NULL ELSE 'R$ ' || format('{:,.2f}', amount) END AS amount_grouped
FROM ledger
