-- The wide report of each enrollment's oldest and newest records. The run time is left out.
WITH bounded AS (
    SELECT
        student_id,
        course_code,
        COLUMNS(['status', 'fee', 'paid', 'due_on', 'remark'])::VARCHAR,
        _change_type,
        _commit_timestamp = min(_commit_timestamp) OVER same_key AS is_first,
        _commit_timestamp = max(_commit_timestamp) OVER same_key AS is_last
    FROM enrollment_feed
    WHERE _commit_version >= 2
    WINDOW same_key AS (PARTITION BY student_id, course_code)
),
pairs AS (
    SELECT
        student_id,
        course_code,
        if(o.status <> n.status, o.status || ' -> ' || n.status, '') AS status,
        if(o.fee <> n.fee, o.fee || ' -> ' || n.fee, '') AS fee,
        if(o.paid <> n.paid, o.paid || ' -> ' || n.paid, '') AS paid,
        if(o.due_on <> n.due_on, o.due_on || ' -> ' || n.due_on, '') AS due_on,
        if(o.remark <> n.remark, o.remark || ' -> ' || n.remark, '') AS remark
    FROM bounded o
    JOIN bounded n USING (student_id, course_code)
    WHERE n.is_last AND n._change_type = 'update_postimage'
      AND ((o.is_first AND o._change_type = 'update_preimage')
        OR ((o.is_first OR o.is_last) AND o._change_type = 'insert'))
)
SELECT * FROM pairs WHERE status || fee || paid || due_on || remark <> ''
