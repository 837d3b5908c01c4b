-- Each new enrollment with its student's last commit by then.
WITH commits AS (
    SELECT id, _commit_version AS version, _commit_timestamp AS commit_time, name, grade, year, age,
        _change_type IN ('insert', 'update_postimage') AS present
    FROM student_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, _commit_version
        ORDER BY present DESC, name DESC NULLS LAST, grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
enrolled AS (
    SELECT DISTINCT student_id, course_code, _commit_timestamp AS enrolled_at
    FROM enrollment_feed
    WHERE _change_type = 'insert' AND student_id IS NOT NULL AND course_code IS NOT NULL
)
SELECT
    student_id, course_code, enrolled_at,
    present IS TRUE AS student_found,
    CASE WHEN present THEN grade END AS grade,
    CASE WHEN present THEN year END AS year,
    CASE WHEN present THEN age END AS age
FROM enrolled
LEFT JOIN commits ON id = student_id AND commit_time <= enrolled_at
QUALIFY row_number() OVER (PARTITION BY student_id, course_code, enrolled_at ORDER BY version DESC) = 1
