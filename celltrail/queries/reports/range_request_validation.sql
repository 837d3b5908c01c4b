-- Each request's status, and the feed rows that a good one selects.
WITH parsed AS (
    SELECT
        * REPLACE (lower(table_name) AS table_name),
        try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS start_at,
        try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS end_at
    FROM report_requests
),
requests AS (
    SELECT
        *,
        CASE
            WHEN table_name IS NULL OR table_name NOT IN ('students', 'enrollments') THEN 'unknown_table'
            WHEN coalesce(start_version, end_version) IS NOT NULL
             AND coalesce(start_time, end_time) IS NOT NULL THEN 'mixed'
            WHEN start_version IS NULL AND start_time IS NULL THEN 'no_start'
            WHEN start_time IS DISTINCT FROM strftime(start_at, '%Y-%m-%d %H:%M:%S')
              OR end_time IS DISTINCT FROM strftime(end_at, '%Y-%m-%d %H:%M:%S') THEN 'bad_time'
            WHEN start_version > end_version OR start_at > end_at THEN 'reversed'
            ELSE 'ok'
        END AS verdict
    FROM parsed
),
feeds AS (
    SELECT 'students' AS feed, _commit_version, _commit_timestamp FROM student_feed
    UNION ALL
    SELECT 'enrollments', _commit_version, _commit_timestamp FROM enrollment_feed
)
SELECT
    request_id,
    verdict AS status,
    min(_commit_version) AS first_version,
    max(_commit_version) AS last_version,
    CASE WHEN verdict = 'ok' THEN count(_commit_version) END AS feed_rows
FROM requests
LEFT JOIN feeds ON verdict = 'ok' AND feed = table_name
  AND (_commit_version BETWEEN start_version AND coalesce(end_version, _commit_version)
    OR timezone('UTC', _commit_timestamp) BETWEEN start_at AND coalesce(end_at, 'infinity'))
GROUP BY request_id, verdict
