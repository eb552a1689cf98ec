-- Stored expenses brought up to the newest landed version of each document.
WITH {landed_records},
versions AS (
    SELECT n.*, TRUE AS found FROM norm_expenses n JOIN records r
      ON n.run_id = r.run_id AND n.member_id = r.member_id AND n.page = r.page AND n.pos = r.pos
    QUALIFY ROW_NUMBER() OVER (PARTITION BY n.doc_id, n.member_id ORDER BY r.fetched_at DESC, n.run_id DESC, n.page DESC, n.pos DESC) = 1
)
SELECT e.doc_id, e.member_id,
       CASE WHEN v.found THEN v.doc_date ELSE e.doc_date END AS doc_date,
       CASE WHEN v.found THEN v.amount ELSE e.amount END AS amount,
       CASE WHEN v.found THEN v.category ELSE e.category END AS category,
       COALESCE(v.found AND (v.doc_date IS DISTINCT FROM e.doc_date OR v.amount IS DISTINCT FROM e.amount
                OR v.category IS DISTINCT FROM e.category), FALSE) AS amended
FROM expenses e LEFT JOIN versions v ON e.doc_id = v.doc_id AND e.member_id = v.member_id
