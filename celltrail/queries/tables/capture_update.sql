-- Both images of every updated row.
WITH promoted AS (
    SELECT * REPLACE (grade + 1 AS grade, year + 1 AS year) FROM student_copy WHERE name LIKE 'T%'
),
images AS (
    SELECT *, 'update_preimage' AS _change_type FROM student_copy WHERE name LIKE 'T%'
    UNION ALL
    SELECT *, 'update_postimage' FROM promoted
)
SELECT *, 45000001::BIGINT AS _commit_version, TIMESTAMPTZ '2024-07-21 00:00:00+00' AS _commit_timestamp
FROM images
