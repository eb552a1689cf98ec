-- Every (member, party) shown by readable roster pages, with runs and times.
WITH {landed_records}
SELECT member_id, party, MIN(run_id) AS first_run, MAX(run_id) AS last_run, CAST(COUNT(DISTINCT run_id) AS BIGINT) AS n_runs,
       MIN(fetched_at) AS first_seen, MAX(fetched_at) AS last_seen
FROM norm_members GROUP BY member_id, party
