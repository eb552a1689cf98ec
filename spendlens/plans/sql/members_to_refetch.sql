-- Planned members never fetched or stopped early.
WITH {landed_records}
SELECT p.run_id, p.member_id,
       CASE WHEN r.stop_reason IS NULL THEN 'not_fetched' ELSE 'early_stop' END AS reason,
       CAST(CASE WHEN r.stop_reason IS NULL THEN 1 ELSE r.stop_page END AS INTEGER) AS from_page
FROM plan p LEFT JOIN report r ON r.run_id = p.run_id AND r.member_id = p.member_id
WHERE r.stop_reason IS NULL OR r.stop_reason NOT IN ('no_records', 'none')
