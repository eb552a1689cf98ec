-- Headline figures, parties and members of the period, with members told apart by id.
WITH per_member AS (
    SELECT e.member_id, m.name, m.party, COALESCE(SUM(e.amount), 0) AS total
    FROM expenses e JOIN members m ON e.member_id = m.member_id GROUP BY ALL
),
parties AS (SELECT party, SUM(total) AS total, COUNT(*) AS n FROM per_member WHERE party IS NOT NULL GROUP BY party)
SELECT 'overall' AS section, CAST(NULL AS VARCHAR) AS party, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS BIGINT) AS position,
       CAST(NULL AS VARCHAR) AS name, CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS total, COUNT(*) AS n_members,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST(SUM(total) AS DOUBLE) / COUNT(*) END AS mean_per_member
FROM per_member
UNION ALL
SELECT 'party', party, NULL, ROW_NUMBER() OVER (ORDER BY total DESC, party), NULL, total, n, CAST(total AS DOUBLE) / n FROM parties
UNION ALL
SELECT 'member', party, member_id, ROW_NUMBER() OVER (ORDER BY total DESC, member_id), name, total, NULL, NULL FROM per_member
