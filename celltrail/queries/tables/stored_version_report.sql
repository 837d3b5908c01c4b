-- The changed cells between the table as loaded and as updated; rows that share an id are all paired.
WITH versions AS (
    SELECT 1 AS version, id, grade, year, age FROM student_copy
    UNION ALL
    SELECT 2, id, if(name LIKE 'T%', grade + 1, grade), if(name LIKE 'T%', year + 1, year), age FROM student_copy
),
cells AS (
    UNPIVOT (SELECT version, id, COLUMNS(['grade', 'year', 'age'])::VARCHAR FROM versions)
    ON grade, year, age INTO NAME variable VALUE text
)
SELECT id, variable, format('{} -> {}', o.text, n.text) AS value, 1::BIGINT AS old_version, 2::BIGINT AS new_version
FROM cells o
JOIN cells n USING (id, variable)
WHERE o.version = 1 AND n.version = 2 AND o.text <> n.text
