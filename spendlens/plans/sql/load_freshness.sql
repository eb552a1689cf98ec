-- How far each member's stored history lags the newest document seen.
WITH {landed_records}
, seen AS (SELECT member_id, MAX(doc_date) AS newest_seen FROM norm_expenses GROUP BY member_id)
SELECT COALESCE(m.member_id, s.member_id) AS member_id, m.mark, s.newest_seen,
       CAST(s.newest_seen - m.mark AS INTEGER) AS lag_days
FROM marks m FULL OUTER JOIN seen s ON m.member_id = s.member_id
