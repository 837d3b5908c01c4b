-- The changed cells of enrollments between two times.
WITH changes AS (
    SELECT *
    FROM enrollment_feed
    WHERE _commit_timestamp BETWEEN TIMESTAMPTZ '2024-05-05 00:00:00+00' AND TIMESTAMPTZ '2024-09-07 00:00:00+00'
),
cells AS (
    UNPIVOT (
        SELECT
            student_id, course_code,
            _change_type = 'update_postimage' AS is_new,
            COLUMNS(['status', 'fee', 'paid', 'due_on', 'remark'])::VARCHAR
        FROM changes
        WHERE _change_type <> 'delete'
    ) ON status, fee, paid, due_on, remark INTO NAME variable VALUE text
),
differences AS (
    SELECT
        student_id, course_code,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM cells o
    JOIN cells n USING (student_id, course_code, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT student_id, course_code, variable, value FROM differences
