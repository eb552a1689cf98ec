-- Landed pages decoded and normalised: the tables that the loading queries build on.
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY run_id, member_id, page
        ORDER BY fetched_at DESC NULLS LAST, COALESCE(status = 200, FALSE) DESC, status DESC NULLS LAST,
                 body DESC NULLS LAST, error DESC NULLS LAST) AS copy
    FROM raw_pages
),
pages AS (SELECT * EXCLUDE (copy) FROM ranked WHERE copy = 1),
classified AS (
    SELECT *,
        CASE WHEN status IS NULL OR status <> 200 THEN 'http_' || COALESCE(CAST(status AS VARCHAR), 'null')
             WHEN body IS NULL OR NOT regexp_matches(body, '\S') THEN 'blank'
             WHEN NOT json_valid(body) THEN 'invalid_json'
             WHEN json_type(body, '$.dados') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.dados') = 0 THEN 'no_records'
        END AS reason
    FROM pages
),
stops AS (
    SELECT run_id, member_id, MIN(page) AS stop_page, ARG_MIN(reason, page) AS stop_reason
    FROM classified WHERE reason IS NOT NULL GROUP BY run_id, member_id
),
seq_pages AS (
    SELECT c.*, s.stop_page, s.stop_reason, (s.stop_page IS NULL OR c.page < s.stop_page) AS kept
    FROM classified c LEFT JOIN stops s ON c.run_id = s.run_id AND c.member_id IS NOT DISTINCT FROM s.member_id
),
records AS (
    SELECT run_id, member_id, page, fetched_at,
           CAST(UNNEST(range(CAST(json_array_length(body, '$.dados') AS BIGINT))) AS INTEGER) AS pos,
           UNNEST(json_extract(body, '$.dados[*]')) AS record
    FROM seq_pages WHERE kept
),
expense_recs AS (
    SELECT run_id, member_id, page, pos, fetched_at,
           json_extract_string(record, '$.codDocumento') AS doc_code,
           json_extract_string(record, '$.dataDocumento') AS date_text,
           CAST(json_extract_string(record, '$.valorDocumento') AS DECIMAL(18,2)) AS amount,
           json_extract_string(record, '$.tipoDespesa') AS category
    FROM records WHERE member_id IS NOT NULL
),
roster_recs AS (
    SELECT run_id, page, pos, fetched_at,
           TRY_CAST(json_extract_string(record, '$.id') AS BIGINT) AS id,
           json_extract_string(record, '$.nome') AS name, json_exists(record, '$.nome') AS has_name,
           json_extract_string(record, '$.siglaPartido') AS party, json_exists(record, '$.siglaPartido') AS has_party,
           json_extract_string(record, '$.siglaUf') AS state, json_exists(record, '$.siglaUf') AS has_state
    FROM records WHERE member_id IS NULL
),
norm_members AS (
    SELECT run_id, page, pos, fetched_at, id AS member_id, name,
           CASE WHEN has_party THEN party ELSE 'S/P' END AS party,
           CASE WHEN has_state THEN state ELSE '??' END AS state
    FROM roster_recs WHERE id IS NOT NULL AND has_name
),
exp_class AS (
    SELECT *,
        (date_text IS NULL OR date_text = '') AS undated,
        CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(TRY_STRPTIME(substr(date_text, 1, 10), '%Y-%m-%d') AS DATE) END AS parsed_date
    FROM expense_recs
),
norm_expenses AS (
    SELECT run_id, member_id, page, pos, doc_code AS doc_id, parsed_date AS doc_date, amount, category
    FROM exp_class WHERE NOT undated AND doc_code IS NOT NULL AND parsed_date IS NOT NULL
),
marks AS (SELECT member_id, MAX(doc_date) AS mark FROM expenses GROUP BY member_id),
kept_expenses AS (
    SELECT n.*, m.mark FROM norm_expenses n LEFT JOIN marks m ON n.member_id = m.member_id
    WHERE m.mark IS NULL OR n.doc_date > m.mark
),
winners AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY run_id, member_id, page, pos) AS rn FROM kept_expenses
    ) WHERE rn = 1
),
appended AS (
    SELECT doc_id, member_id, doc_date, amount, category FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM expenses e WHERE e.doc_id = w.doc_id)
),
latest_members AS (
    SELECT member_id, name, party, state FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY fetched_at DESC, run_id DESC, page DESC, pos DESC) AS rn
        FROM norm_members
    ) WHERE rn = 1
),
refreshed AS (
    SELECT member_id, name, party, state FROM members m
    WHERE NOT EXISTS (SELECT 1 FROM latest_members l WHERE l.member_id = m.member_id)
    UNION ALL SELECT * FROM latest_members
),
report AS (
    SELECT run_id, member_id, CAST(COUNT(*) AS BIGINT) AS pages, CAST(COUNT(*) FILTER (WHERE kept) AS BIGINT) AS pages_kept,
           CAST(COALESCE(SUM(CASE WHEN kept THEN json_array_length(body, '$.dados') END), 0) AS BIGINT) AS records,
           MIN(stop_page) AS stop_page, COALESCE(MIN(stop_reason), 'none') AS stop_reason
    FROM seq_pages GROUP BY run_id, member_id
),
plan AS (
    SELECT run_id, member_id, CAST(ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY page, pos) - 1 AS BIGINT) AS position
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, member_id ORDER BY page, pos) AS rn FROM norm_members
    ) WHERE rn = 1
)
