-- Spend per supplier over the newest row of each landed document.
WITH {landed_records},
documents AS (
    SELECT n.*, json_extract_string(r.record, '$.nomeFornecedor') AS supplier
    FROM norm_expenses n JOIN records r
      ON n.run_id = r.run_id AND n.member_id = r.member_id AND n.page = r.page AND n.pos = r.pos
    QUALIFY ROW_NUMBER() OVER (PARTITION BY n.doc_id ORDER BY r.fetched_at DESC, n.run_id DESC, n.member_id DESC, n.page DESC, n.pos DESC) = 1
),
by_member AS (SELECT supplier, member_id, COUNT(*) AS n, COALESCE(SUM(amount), 0) AS spent FROM documents GROUP BY ALL),
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY supplier ORDER BY spent DESC, member_id) AS place FROM by_member),
totals AS (
    SELECT supplier, CAST(SUM(n) AS BIGINT) AS n_docs, COUNT(*) AS n_members, CAST(SUM(spent) AS DECIMAL(38,2)) AS total,
           MIN(member_id) FILTER (WHERE place = 1) AS top_member_id,
           CAST(MIN(spent) FILTER (WHERE place = 1) AS DECIMAL(38,2)) AS top_total
    FROM placed GROUP BY supplier
)
SELECT *, CASE WHEN total <> 0 THEN CAST(top_total AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share FROM totals
