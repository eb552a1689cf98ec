-- The ledger rebuilt from the refreshed members and the grown expense store.
WITH {landed_records}
, store AS (
    SELECT doc_id, member_id, doc_date, amount, category FROM expenses UNION ALL SELECT * FROM appended
)
SELECT s.doc_id, s.member_id, r.name, r.party, s.doc_date, s.amount, s.category,
       r.name || ' (' || r.party || ')' AS member_label, strftime(s.doc_date, '%Y-%m') AS month
FROM store s JOIN refreshed r ON s.member_id = r.member_id
