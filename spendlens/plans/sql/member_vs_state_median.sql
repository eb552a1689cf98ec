-- Each member's mean spend per active month beside the median of the members of their state.
WITH means AS (
    SELECT e.member_id, m.name, m.state, COUNT(DISTINCT strftime(e.doc_date, '%Y-%m')) AS months,
           CAST(COALESCE(SUM(e.amount), 0) AS DECIMAL(38,2)) AS total
    FROM expenses e JOIN members m ON e.member_id = m.member_id
    WHERE m.state IS NOT NULL AND m.state <> '??' GROUP BY ALL
),
compared AS (
    SELECT *, CAST(total AS DOUBLE) / months AS monthly_mean, COUNT(*) OVER (PARTITION BY state) AS n_members,
           MEDIAN(CAST(total AS DOUBLE) / months) OVER (PARTITION BY state) AS state_median
    FROM means
)
SELECT member_id, name, state, months, total, monthly_mean, n_members, state_median,
       CASE WHEN state_median <> 0 THEN monthly_mean / state_median END AS ratio
FROM compared
