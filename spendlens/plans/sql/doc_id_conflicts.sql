-- Codes arriving with more than one version.
WITH {landed_records}
, versions AS (
    SELECT DISTINCT doc_id, member_id, doc_date, amount, category, FALSE AS is_stored FROM norm_expenses
    UNION ALL
    SELECT doc_id, member_id, doc_date, amount, category, TRUE FROM expenses WHERE doc_id IN (SELECT doc_id FROM norm_expenses)
),
v AS (SELECT DISTINCT doc_id, member_id, doc_date, amount, category FROM versions)
SELECT doc_id, CAST((SELECT COUNT(*) FROM v WHERE v.doc_id = x.doc_id) AS BIGINT) AS versions,
       CAST(COUNT(DISTINCT member_id) AS BIGINT) AS members, BOOL_OR(is_stored) AS stored,
       list_sort(list_distinct(list(amount))) AS amounts
FROM versions x GROUP BY doc_id
HAVING (SELECT COUNT(*) FROM v WHERE v.doc_id = x.doc_id) > 1
