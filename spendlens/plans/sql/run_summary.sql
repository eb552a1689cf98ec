-- One monitoring line per run.
WITH {landed_records}
, per_run AS (
    SELECT run_id,
           CAST(COALESCE(SUM(records) FILTER (WHERE member_id IS NULL), 0) AS BIGINT) AS roster_records,
           CAST(COUNT(DISTINCT member_id) AS BIGINT) AS members_fetched,
           CAST(COALESCE(SUM(records) FILTER (WHERE member_id IS NOT NULL), 0) AS BIGINT) AS expense_records,
           CAST(COUNT(*) FILTER (WHERE member_id IS NOT NULL AND stop_reason NOT IN ('no_records', 'none')) AS BIGINT) AS early_stops
    FROM report GROUP BY run_id
),
span AS (SELECT run_id, MIN(fetched_at) AS first_fetch, MAX(fetched_at) AS last_fetch FROM raw_pages GROUP BY run_id)
SELECT p.*, s.first_fetch, s.last_fetch FROM per_run p JOIN span s ON p.run_id = s.run_id
