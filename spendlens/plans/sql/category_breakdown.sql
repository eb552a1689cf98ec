-- Each selected member's spend by category, with the under-2% tail folded into one row.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
sel_labels AS (
    SELECT name || ' (' || party || ')' AS label FROM members WHERE member_id IN (990101, 990215, 990377)
),
selected AS (
    SELECT * FROM ledger WHERE party IS NOT NULL AND member_label IN (SELECT label FROM sel_labels)
),
scope AS (SELECT * FROM selected),
v AS (
    SELECT member_label, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS v
    FROM scope WHERE category IS NOT NULL AND member_label IS NOT NULL GROUP BY member_label, category
),
t AS (SELECT *, SUM(v) OVER (PARTITION BY member_label) AS t FROM v),
b AS (
    SELECT member_label, category, v,
           NOT (CASE WHEN t > 0 THEN v >= 0.02 * t WHEN t < 0 THEN v <= 0.02 * t ELSE v > 0 END) AS is_other
    FROM t
),
r AS (
    SELECT member_label, CASE WHEN is_other THEN 'Outros' ELSE category END AS category, is_other,
           CAST(SUM(v) AS DECIMAL(38,2)) AS total
    FROM b GROUP BY ALL
),
k AS (SELECT * FROM r WHERE NOT is_other OR total > 0),
s AS (SELECT *, SUM(total) OVER (PARTITION BY member_label) AS label_total FROM k)
SELECT member_label, category, is_other, total,
       CASE WHEN label_total = 0 THEN NULL ELSE CAST(total AS DOUBLE) / CAST(label_total AS DOUBLE) END AS share
FROM s
