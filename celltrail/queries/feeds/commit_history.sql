-- Every commit that a feed or the log knows of.
WITH feeds AS (
    SELECT 'students' AS table_name, _change_type, _commit_version, _commit_timestamp FROM student_feed
    UNION ALL
    SELECT 'enrollments', _change_type, _commit_version, _commit_timestamp FROM enrollment_feed
),
sizes AS (
    SELECT
        table_name,
        _commit_version AS version,
        min(_commit_timestamp) AS seen_at,
        count(*) FILTER (_change_type = 'insert') AS inserts,
        count(*) FILTER (_change_type = 'update_postimage') AS updates,
        count(*) FILTER (_change_type = 'delete') AS deletes
    FROM feeds
    GROUP BY ALL
)
SELECT
    table_name,
    version,
    CASE WHEN l.version IS NULL THEN 'feed' WHEN s.version IS NULL THEN 'log' ELSE 'both' END AS found_in,
    coalesce(committed_at, seen_at) AS commit_time,
    operation,
    user_name,
    coalesce(inserts, 0) AS inserts,
    coalesce(updates, 0) AS updates,
    coalesce(deletes, 0) AS deletes
FROM sizes s
FULL JOIN commit_log l USING (table_name, version)
