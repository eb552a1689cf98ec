-- What became of each member's incoming records in one load.
WITH {landed_records}
, c AS (
    SELECT x.*, (NOT undated AND doc_code IS NOT NULL AND parsed_date IS NULL) OR (NOT undated AND doc_code IS NULL) AS rejected,
           (NOT undated AND doc_code IS NOT NULL AND parsed_date IS NOT NULL) AS valid, m.mark
    FROM exp_class x LEFT JOIN marks m ON x.member_id = m.member_id
),
k AS (
    SELECT c.*, valid AND (mark IS NULL OR parsed_date > mark) AS kept,
           EXISTS (SELECT 1 FROM expenses e WHERE e.doc_id = c.doc_code) AS stored
    FROM c
),
w AS (
    SELECT run_id, member_id, page, pos FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY doc_code ORDER BY run_id, member_id, page, pos) AS r FROM k WHERE kept AND NOT stored
    ) WHERE r = 1
),
f AS (
    SELECT k.*, EXISTS (SELECT 1 FROM w WHERE w.run_id = k.run_id AND w.member_id = k.member_id AND w.page = k.page AND w.pos = k.pos) AS appended
    FROM k
)
SELECT member_id, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE undated) AS BIGINT) AS undated,
       CAST(COUNT(*) FILTER (WHERE rejected) AS BIGINT) AS rejected,
       CAST(COUNT(*) FILTER (WHERE valid AND NOT kept) AS BIGINT) AS before_mark,
       CAST(COUNT(*) FILTER (WHERE kept AND stored) AS BIGINT) AS already_stored,
       CAST(COUNT(*) FILTER (WHERE kept AND NOT stored AND NOT appended) AS BIGINT) AS repeated,
       CAST(COUNT(*) FILTER (WHERE appended) AS BIGINT) AS appended
FROM f GROUP BY member_id
