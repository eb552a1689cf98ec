-- Members a roster refresh adds or changes.
WITH {landed_records}
SELECT l.member_id, CASE WHEN m.member_id IS NULL THEN 'new' ELSE 'changed' END AS change,
       m.name AS old_name, m.party AS old_party, m.state AS old_state,
       l.name AS new_name, l.party AS new_party, l.state AS new_state
FROM latest_members l LEFT JOIN members m ON l.member_id = m.member_id
WHERE m.member_id IS NULL OR l.name IS DISTINCT FROM m.name OR l.party IS DISTINCT FROM m.party OR l.state IS DISTINCT FROM m.state
