-- The changed cells per author and column, and per author overall.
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
            {variable: 'grade', old: o.grade::DOUBLE, new: n.grade::DOUBLE},
            {variable: 'year', old: o.year::DOUBLE, new: n.year::DOUBLE},
            {variable: 'age', old: o.age::DOUBLE, new: n.age::DOUBLE}
        ], recursive := true)
    FROM updates
),
authored AS (
    SELECT user_name, unnest([variable, 'all']) AS variable, id, version
    FROM cells
    LEFT JOIN (SELECT * FROM commit_log WHERE table_name = 'students') USING (version)
    WHERE old <> new
)
SELECT
    user_name,
    variable,
    count(*) AS changed_cells,
    count(DISTINCT id) AS changed_ids,
    count(DISTINCT version) AS commits
FROM authored
GROUP BY ALL
