-- The cells of an enrollment that differ, gathered per pair of images.
WITH cells AS MATERIALIZED (
    UNPIVOT (
        SELECT
            student_id, course_code,
            _change_type = 'update_postimage' AS is_new,
            row_number() OVER () AS image,
            COLUMNS(['status', 'fee', 'paid', 'due_on', 'remark'])::VARCHAR
        FROM enrollment_feed
        WHERE _commit_version >= 2 AND _change_type <> 'delete'
    ) ON status, fee, paid, due_on, remark INTO NAME variable VALUE text
),
differences AS (
    SELECT
        student_id, course_code,
        [o.image, n.image] AS pair,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM cells o
    JOIN cells n USING (student_id, course_code, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT student_id, course_code, coalesce(COLUMNS(['status', 'fee', 'paid', 'due_on', 'remark']), '')
FROM differences PIVOT (first(value) FOR variable IN ('status', 'fee', 'paid', 'due_on', 'remark'))
