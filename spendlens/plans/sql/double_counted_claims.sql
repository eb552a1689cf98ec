-- Claims held under several document codes, among stored and newly landed documents.
WITH {landed_records},
newcomers AS (
    SELECT doc_id, member_id, doc_date, amount, category FROM norm_expenses n
    WHERE NOT EXISTS (SELECT 1 FROM expenses e WHERE e.doc_id = n.doc_id)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY run_id, member_id, page, pos) = 1
),
together AS (SELECT *, 1 AS held FROM expenses UNION ALL SELECT *, 0 FROM newcomers)
SELECT member_id, doc_date, amount, category, LIST(doc_id ORDER BY doc_id) AS doc_ids, COUNT(*) AS n_docs,
       CAST(SUM(held) AS BIGINT) AS n_stored, CAST(amount * (COUNT(*) - 1) AS DECIMAL(38,2)) AS excess
FROM together WHERE amount <> 0 GROUP BY member_id, doc_date, amount, category HAVING COUNT(*) > 1
