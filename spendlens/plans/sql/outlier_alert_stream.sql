-- New documents above ten times the ledger's mean amount, on any readable landed page.
WITH readable AS (
    SELECT DISTINCT member_id, body FROM raw_pages
    WHERE member_id IS NOT NULL AND status = 200 AND json_valid(body) AND json_type(body, '$.dados') = 'ARRAY'
),
found AS (SELECT member_id, UNNEST(json_extract(body, '$.dados[*]')) AS record FROM readable),
incoming AS (
    SELECT json_extract_string(record, '$.codDocumento') AS doc_id, member_id,
           CASE WHEN regexp_matches(json_extract_string(record, '$.dataDocumento'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(TRY_STRPTIME(substr(json_extract_string(record, '$.dataDocumento'), 1, 10), '%Y-%m-%d') AS DATE) END AS doc_date,
           CAST(json_extract_string(record, '$.valorDocumento') AS DECIMAL(18,2)) AS amount,
           json_extract_string(record, '$.tipoDespesa') AS category
    FROM found
),
usual AS (
    SELECT SUM(e.amount) AS total, COUNT(e.amount) AS n FROM expenses e JOIN members m ON e.member_id = m.member_id
)
SELECT DISTINCT doc_id, member_id, doc_date, amount, category FROM incoming, usual
WHERE doc_id IS NOT NULL AND doc_date IS NOT NULL AND amount * n > 10 * total
  AND doc_id NOT IN (SELECT doc_id FROM expenses)
