-- The changes whose next one goes straight back.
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
        id, version,
        unnest([
            {variable: 'grade', old: o.grade::DOUBLE, new: n.grade::DOUBLE, value: o.grade || ' -> ' || n.grade},
            {variable: 'year', old: o.year::DOUBLE, new: n.year::DOUBLE, value: o.year || ' -> ' || n.year},
            {variable: 'age', old: o.age::DOUBLE, new: n.age::DOUBLE, value: o.age || ' -> ' || n.age}
        ], recursive := true)
    FROM updates
)
SELECT id, variable, version, lead(version) OVER w AS reverted_version, value
FROM cells
WHERE old <> new
WINDOW w AS (PARTITION BY id, variable ORDER BY version)
QUALIFY lead(old) OVER w = new AND lead(new) OVER w = old
