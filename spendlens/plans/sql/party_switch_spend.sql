-- Spend before and after each party switch: every document takes the party of its day, and the days
-- between two switches form one stretch.
WITH held AS (
    SELECT member_id, start_date, party FROM party_terms
    QUALIFY ROW_NUMBER() OVER (PARTITION BY member_id, start_date ORDER BY term_id DESC) = 1
),
steps AS (
    SELECT *, CASE WHEN ROW_NUMBER() OVER w > 1 AND party IS DISTINCT FROM LAG(party) OVER w THEN 1 ELSE 0 END AS switched
    FROM held WINDOW w AS (PARTITION BY member_id ORDER BY start_date)
),
numbered AS (SELECT *, SUM(switched) OVER (PARTITION BY member_id ORDER BY start_date) AS stretch FROM steps),
stretches AS (SELECT member_id, stretch, party, MIN(start_date) AS since FROM numbered GROUP BY ALL),
placed AS (
    SELECT n.member_id, n.stretch, COUNT(*) AS n_docs, COALESCE(SUM(e.amount), 0) AS total
    FROM expenses e ASOF JOIN numbered n ON e.member_id = n.member_id AND e.doc_date >= n.start_date
    GROUP BY ALL
),
spend AS (
    SELECT s.*, COALESCE(p.n_docs, 0) AS n_docs, CAST(COALESCE(p.total, 0) AS DECIMAL(38,2)) AS total
    FROM stretches s LEFT JOIN placed p ON s.member_id = p.member_id AND s.stretch = p.stretch
)
SELECT a.member_id, a.since AS switch_date, m.name, b.party AS party_before, a.party AS party_after,
       b.n_docs AS n_docs_before, b.total AS total_before, a.n_docs AS n_docs_after, a.total AS total_after
FROM spend a JOIN spend b ON a.member_id = b.member_id AND a.stretch = b.stretch + 1
JOIN members m ON m.member_id = a.member_id
