-- Stored members without any stored expense.
SELECT member_id, name, party, state FROM members m
WHERE NOT EXISTS (SELECT 1 FROM expenses e WHERE e.member_id = m.member_id)
