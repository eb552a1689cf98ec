-- Claims, refunds, net and refund ratio per member label and category.
WITH ledger AS (
    SELECT e.doc_id, e.member_id, m.name, m.party, e.doc_date, e.amount, e.category,
           m.name || ' (' || m.party || ')' AS member_label,
           strftime(e.doc_date, '%Y-%m') AS month
    FROM expenses e JOIN members m ON e.member_id = m.member_id
),
g AS (
    SELECT member_label, category,
           CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS claimed,
           CAST(COALESCE(SUM(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS refunded,
           CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS net,
           CAST(COUNT(*) FILTER (WHERE amount < 0) AS BIGINT) AS n_refunds
    FROM ledger WHERE member_label IS NOT NULL AND category IS NOT NULL GROUP BY member_label, category
)
SELECT *, CASE WHEN claimed = 0 THEN NULL ELSE CAST(refunded AS DOUBLE) / CAST(claimed AS DOUBLE) END AS refund_ratio FROM g
