-- The distinct changed cells between the update images of one enrollment and commit.
WITH cells AS (
    UNPIVOT (
        SELECT
            student_id, course_code, _commit_version,
            _change_type = 'update_postimage' AS is_new,
            COLUMNS(['status', 'fee', 'paid', 'due_on', 'remark'])::VARCHAR
        FROM enrollment_feed
        WHERE starts_with(_change_type, 'update_')
    ) ON status, fee, paid, due_on, remark INTO NAME variable VALUE text
),
differences AS (
    SELECT
        student_id, course_code, _commit_version,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM cells o
    JOIN cells n USING (student_id, course_code, _commit_version, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT DISTINCT student_id, course_code, _commit_version AS version, variable, value FROM differences
