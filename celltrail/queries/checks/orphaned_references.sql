-- The present enrollments without a present student, at one moment.
WITH students AS (
    SELECT id, _commit_version AS version, _change_type IN ('insert', 'update_postimage') AS present
    FROM student_feed
    WHERE id IS NOT NULL
      AND _commit_timestamp <= TIMESTAMPTZ '2024-10-18 16:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, present DESC) = 1
),
enrollments AS (
    SELECT student_id, course_code, _commit_version AS version,
        _change_type IN ('insert', 'update_postimage') AS present
    FROM enrollment_feed
    WHERE student_id IS NOT NULL AND course_code IS NOT NULL
      AND _commit_timestamp <= TIMESTAMPTZ '2024-10-18 16:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY student_id, course_code ORDER BY version DESC, present DESC) = 1
)
SELECT
    student_id,
    course_code,
    CASE WHEN id IS NULL THEN 'unknown' ELSE 'gone' END AS cause,
    s.version AS student_version
FROM enrollments e
LEFT JOIN students s ON id = student_id
WHERE e.present AND s.present IS NOT TRUE
