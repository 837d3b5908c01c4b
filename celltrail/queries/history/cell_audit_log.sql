-- Every cell that a single update altered.
WITH images AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM student_feed)
    QUALIFY count(*) OVER (PARTITION BY id, _commit_version, _change_type) = 1
),
updates AS (
    SELECT id, _commit_version AS version, n._commit_timestamp AS commit_time, o, n
    FROM images o
    JOIN images n USING (id, _commit_version)
    WHERE o._change_type = 'update_preimage' AND n._change_type = 'update_postimage'
),
cells AS (
    SELECT
        id, version, commit_time,
        unnest([
            {variable: 'grade', differs: o.grade IS DISTINCT FROM n.grade,
             old: o.grade::VARCHAR, new: n.grade::VARCHAR},
            {variable: 'year', differs: o.year IS DISTINCT FROM n.year, old: o.year::VARCHAR, new: n.year::VARCHAR},
            {variable: 'age', differs: o.age IS DISTINCT FROM n.age, old: o.age::VARCHAR, new: n.age::VARCHAR}
        ], recursive := true)
    FROM updates
)
SELECT id, version, variable, old AS old_value, new AS new_value, commit_time, user_name
FROM cells
LEFT JOIN (SELECT * FROM commit_log WHERE table_name = 'students') USING (version)
WHERE differs
