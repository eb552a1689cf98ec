-- Codes arriving in more than one version, with the runs of each version.
WITH {landed_records}, versions AS (
    SELECT doc_id, member_id, doc_date, amount, category, MIN(run_id) AS first_run, MAX(run_id) AS last_run,
           CAST(COUNT(*) AS BIGINT) AS n_records
    FROM norm_expenses GROUP BY doc_id, member_id, doc_date, amount, category
),
counts AS (SELECT doc_id, CAST(COUNT(*) AS BIGINT) AS n_versions FROM versions GROUP BY doc_id HAVING COUNT(*) >= 2)
SELECT v.*, c.n_versions FROM versions v JOIN counts c ON v.doc_id = c.doc_id
