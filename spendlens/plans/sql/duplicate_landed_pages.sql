-- Pages landed more than once, with their distinct versions.
WITH copies AS (
    SELECT run_id, member_id, page, CAST(COUNT(*) AS BIGINT) AS copies, MIN(fetched_at) AS first_fetch, MAX(fetched_at) AS last_fetch
    FROM raw_pages GROUP BY run_id, member_id, page HAVING COUNT(*) > 1
),
versions AS (
    SELECT run_id, member_id, page, CAST(COUNT(*) AS BIGINT) AS versions FROM (SELECT DISTINCT * FROM raw_pages) GROUP BY run_id, member_id, page
)
SELECT c.run_id, c.member_id, c.page, c.copies, v.versions, c.first_fetch, c.last_fetch
FROM copies c JOIN versions v ON c.run_id = v.run_id AND c.member_id IS NOT DISTINCT FROM v.member_id AND c.page = v.page
