-- Each student's oldest and newest records since the first load.
WITH changes AS (
    SELECT * FROM student_feed WHERE _commit_version >= 2
)
SELECT f.*
FROM changes f
JOIN (
    SELECT id, min(_commit_timestamp) AS earliest, max(_commit_timestamp) AS latest
    FROM changes
    GROUP BY ALL
) USING (id)
WHERE (_commit_timestamp = earliest AND _change_type IN ('insert', 'update_preimage'))
   OR (_commit_timestamp = latest AND _change_type IN ('insert', 'update_postimage'))
