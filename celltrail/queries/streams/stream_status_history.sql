-- The runs of commits in which an enrollment is present with the same status.
WITH commits AS (
    SELECT
        student_id,
        course_code,
        _commit_version AS version,
        bool_or(_change_type IN ('insert', 'update_postimage')) AS present,
        max(status) FILTER (_change_type IN ('insert', 'update_postimage')) AS status
    FROM enrollment_feed
    WHERE student_id IS NOT NULL AND course_code IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT *
    FROM commits
    WINDOW w AS (PARTITION BY student_id, course_code ORDER BY version)
    QUALIFY present IS DISTINCT FROM lag(present) OVER w
         OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT
    student_id,
    course_code,
    version AS from_version,
    lead(version) OVER (PARTITION BY student_id, course_code ORDER BY version) AS to_version,
    status
FROM starts
QUALIFY present
