-- The single updates of enrollments, by the set of columns that they alter.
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
    concat_ws(
        ',',
        CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
        CASE WHEN o.fee IS DISTINCT FROM n.fee THEN 'fee' END,
        CASE WHEN o.paid IS DISTINCT FROM n.paid THEN 'paid' END,
        CASE WHEN o.due_on IS DISTINCT FROM n.due_on THEN 'due_on' END,
        CASE WHEN o.remark IS DISTINCT FROM n.remark THEN 'remark' END,
        CASE WHEN o.synced_at IS DISTINCT FROM n.synced_at THEN 'synced_at' END
    ) AS changed_columns,
    count(*) AS updates,
    count(*) FILTER (
        o.status <> n.status OR o.fee <> n.fee OR o.paid <> n.paid OR o.due_on <> n.due_on OR o.remark <> n.remark
    ) AS reportable
FROM updates
GROUP BY ALL
