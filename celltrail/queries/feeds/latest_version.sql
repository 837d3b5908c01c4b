-- Each feed's extent.
SELECT
    'students' AS table_name,
    min(_commit_version) AS first_version,
    max(_commit_version) AS latest_version,
    max(_commit_timestamp) AS latest_commit_time
FROM student_feed
UNION ALL
SELECT 'enrollments', min(_commit_version), max(_commit_version), max(_commit_timestamp)
FROM enrollment_feed
