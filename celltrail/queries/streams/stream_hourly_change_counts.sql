-- The feed rows per table and UTC hour.
WITH feeds AS (
    SELECT 'students' AS table_name, _change_type, _commit_version, _commit_timestamp FROM student_feed
    UNION ALL
    SELECT 'enrollments', _change_type, _commit_version, _commit_timestamp FROM enrollment_feed
)
SELECT
    table_name,
    timezone('UTC', date_trunc('hour', timezone('UTC', _commit_timestamp))) AS hour_start,
    count(*) FILTER (_change_type = 'insert') AS inserts,
    count(*) FILTER (_change_type = 'update_postimage') AS updates,
    count(*) FILTER (_change_type = 'delete') AS deletes
FROM feeds
GROUP BY ALL
