-- The table after its load and after its update.
WITH promoted AS (
    SELECT * REPLACE (grade + 1 AS grade, year + 1 AS year) FROM student_copy WHERE name LIKE 'T%'
)
SELECT 1::BIGINT AS version, * FROM student_copy
UNION ALL
SELECT 2, * FROM promoted
UNION ALL
SELECT 2, * FROM student_copy WHERE name IS NULL OR name NOT LIKE 'T%'
