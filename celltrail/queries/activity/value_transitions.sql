-- The single updates of enrollments, by old and new status.
WITH images AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM enrollment_feed)
    QUALIFY count(*) OVER (PARTITION BY student_id, course_code, _commit_version, _change_type) = 1
),
updates AS (
    SELECT student_id, course_code, _commit_version AS version, n._commit_timestamp AS commit_time, o, n
    FROM images o
    JOIN images n USING (student_id, course_code, _commit_version)
    WHERE o._change_type = 'update_preimage' AND n._change_type = 'update_postimage'
)
SELECT
    o.status AS old_status,
    n.status AS new_status,
    count(*) AS updates,
    count(DISTINCT row(student_id, course_code)) AS enrollments,
    count(*) / sum(count(*)) OVER (PARTITION BY o.status) AS share
FROM updates
WHERE o.status <> n.status
GROUP BY o.status, n.status
