-- Names shared by several member ids, with their combined stored spend.
WITH shared AS (
    SELECT name, LIST(member_id ORDER BY member_id) AS member_ids, CAST(COUNT(*) AS BIGINT) AS n_members
    FROM members WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) >= 2
),
spend AS (
    SELECT m.name, SUM(e.amount) AS total
    FROM members m JOIN expenses e ON e.member_id = m.member_id
    WHERE m.name IN (SELECT name FROM shared) GROUP BY m.name
)
SELECT s.name, s.member_ids, s.n_members, CAST(COALESCE(p.total, 0) AS DECIMAL(38,2)) AS total
FROM shared s LEFT JOIN spend p ON p.name = s.name
