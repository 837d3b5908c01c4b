-- The waiting rows that ask for no removal, as inserts.
WITH images AS (
    SELECT id, name, grade, year, age, 'insert' AS _change_type FROM student_intake WHERE is_deleted IS NOT TRUE
)
SELECT *, 45000001::BIGINT AS _commit_version, TIMESTAMPTZ '2024-07-21 00:00:00+00' AS _commit_timestamp
FROM images
