-- Distinct landed pages and members per run, kind and status.
SELECT run_id, CASE WHEN member_id IS NULL THEN 'roster' ELSE 'expense' END AS kind, status,
       CAST(COUNT(*) AS BIGINT) AS pages, CAST(COUNT(DISTINCT member_id) AS BIGINT) AS members
FROM (SELECT DISTINCT * FROM raw_pages)
GROUP BY ALL
