-- Per good request: the changed cells between each key's oldest and newest records.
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
students AS (
    SELECT request_id, f.*
    FROM requests
    JOIN student_feed f ON verdict = 'ok' AND table_name = 'students'
      AND (_commit_version BETWEEN start_version AND coalesce(end_version, _commit_version)
        OR timezone('UTC', _commit_timestamp) BETWEEN start_at AND coalesce(end_at, 'infinity'))
),
student_ends AS (
    SELECT f.*
    FROM students f
    JOIN (
        SELECT request_id, id, min(_commit_timestamp) AS earliest, max(_commit_timestamp) AS latest
        FROM students
        GROUP BY ALL
    ) USING (request_id, id)
    WHERE (_commit_timestamp = earliest AND _change_type IN ('insert', 'update_preimage'))
       OR (_commit_timestamp = latest AND _change_type IN ('insert', 'update_postimage'))
),
student_cells AS (
    UNPIVOT (
        SELECT
            request_id, id,
            _change_type = 'update_postimage' AS is_new,
            COLUMNS(['grade', 'year', 'age'])::VARCHAR
        FROM student_ends
    ) ON grade, year, age INTO NAME variable VALUE text
),
student_differences AS (
    SELECT
        request_id, id,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM student_cells o
    JOIN student_cells n USING (request_id, id, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
),
enrollments AS (
    SELECT request_id, f.*
    FROM requests
    JOIN enrollment_feed f ON verdict = 'ok' AND table_name = 'enrollments'
      AND (_commit_version BETWEEN start_version AND coalesce(end_version, _commit_version)
        OR timezone('UTC', _commit_timestamp) BETWEEN start_at AND coalesce(end_at, 'infinity'))
),
enrollment_ends AS (
    SELECT f.*
    FROM enrollments f
    JOIN (
        SELECT request_id, student_id, course_code, min(_commit_timestamp) AS earliest, max(_commit_timestamp) AS latest
        FROM enrollments
        GROUP BY ALL
    ) USING (request_id, student_id, course_code)
    WHERE (_commit_timestamp = earliest AND _change_type IN ('insert', 'update_preimage'))
       OR (_commit_timestamp = latest AND _change_type IN ('insert', 'update_postimage'))
),
enrollment_cells AS (
    UNPIVOT (
        SELECT
            request_id, student_id, course_code,
            _change_type = 'update_postimage' AS is_new,
            COLUMNS(['status', 'fee', 'paid', 'due_on', 'remark'])::VARCHAR
        FROM enrollment_ends
    ) ON status, fee, paid, due_on, remark INTO NAME variable VALUE text
),
enrollment_differences AS (
    SELECT
        request_id, student_id, course_code,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM enrollment_cells o
    JOIN enrollment_cells n USING (request_id, student_id, course_code, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT request_id, id::VARCHAR AS row_key, variable, value FROM student_differences
UNION ALL
SELECT request_id, student_id || '|' || course_code, variable, value FROM enrollment_differences
