-- The changed cells of all three tables of the column spec.
WITH students AS (
    SELECT * FROM student_feed WHERE _commit_version >= 2
),
student_ends AS (
    SELECT f.*
    FROM students f
    JOIN (
        SELECT id, min(_commit_timestamp) AS earliest, max(_commit_timestamp) AS latest
        FROM students
        GROUP BY ALL
    ) USING (id)
    WHERE (_commit_timestamp = earliest AND _change_type IN ('insert', 'update_preimage'))
       OR (_commit_timestamp = latest AND _change_type IN ('insert', 'update_postimage'))
),
student_cells AS (
    UNPIVOT (
        SELECT
            id,
            _change_type = 'update_postimage' AS is_new,
            COLUMNS(['grade', 'year', 'age'])::VARCHAR
        FROM student_ends
    ) ON grade, year, age INTO NAME variable VALUE text
),
student_differences AS (
    SELECT
        id,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM student_cells o
    JOIN student_cells n USING (id, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
),
enrollments AS (
    SELECT * FROM enrollment_feed WHERE _commit_version >= 2
),
enrollment_ends AS (
    SELECT f.*
    FROM enrollments f
    JOIN (
        SELECT student_id, course_code, min(_commit_timestamp) AS earliest, max(_commit_timestamp) AS latest
        FROM enrollments
        GROUP BY ALL
    ) USING (student_id, course_code)
    WHERE (_commit_timestamp = earliest AND _change_type IN ('insert', 'update_preimage'))
       OR (_commit_timestamp = latest AND _change_type IN ('insert', 'update_postimage'))
),
enrollment_cells AS (
    UNPIVOT (
        SELECT
            student_id, course_code,
            _change_type = 'update_postimage' AS is_new,
            COLUMNS(['status', 'fee', 'paid', 'due_on', 'remark'])::VARCHAR
        FROM enrollment_ends
    ) ON status, fee, paid, due_on, remark INTO NAME variable VALUE text
),
enrollment_differences AS (
    SELECT
        student_id, course_code,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM enrollment_cells o
    JOIN enrollment_cells n USING (student_id, course_code, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
),
profiles AS (
    SELECT *, false AS is_new FROM profiles_old
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM profiles_new
),
profile_cells AS (
    UNPIVOT (
        SELECT
            profile_id,
            is_new,
            COLUMNS(['email', 'credits', 'balance', 'active', 'campus'])::VARCHAR
        FROM profiles
    ) ON email, credits, balance, active, campus INTO NAME variable VALUE text
),
profile_differences AS (
    SELECT
        profile_id,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM profile_cells o
    JOIN profile_cells n USING (profile_id, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT 'students' AS table_name, id::VARCHAR AS row_key, variable, value FROM student_differences
UNION ALL
SELECT 'enrollments', student_id || '|' || course_code, variable, value FROM enrollment_differences
UNION ALL
SELECT 'profiles', profile_id::VARCHAR, variable, value FROM profile_differences
