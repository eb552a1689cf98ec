-- Stored expenses whose member is missing from members.
SELECT doc_id, member_id, doc_date, amount, category FROM expenses e
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = e.member_id)
