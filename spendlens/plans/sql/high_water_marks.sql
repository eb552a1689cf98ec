-- Latest stored date per member.
WITH {landed_records}
SELECT * FROM marks
