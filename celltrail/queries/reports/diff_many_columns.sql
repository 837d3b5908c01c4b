-- The changed marks between each student's oldest and newest gradebook records.
WITH changes AS (
    SELECT * FROM gradebook_feed WHERE _commit_version >= 2
),
ends AS (
    SELECT f.*
    FROM changes f
    JOIN (
        SELECT student_id, min(_commit_timestamp) AS earliest, max(_commit_timestamp) AS latest
        FROM changes
        GROUP BY ALL
    ) USING (student_id)
    WHERE (_commit_timestamp = earliest AND _change_type IN ('insert', 'update_preimage'))
       OR (_commit_timestamp = latest AND _change_type IN ('insert', 'update_postimage'))
),
marks AS (
    UNPIVOT ends ON COLUMNS('^mark_') INTO NAME variable VALUE mark
)
SELECT student_id, variable, o.mark || ' -> ' || n.mark AS value
FROM marks o
JOIN marks n USING (student_id, variable)
WHERE o._change_type IN ('insert', 'update_preimage') AND n._change_type = 'update_postimage' AND o.mark <> n.mark
