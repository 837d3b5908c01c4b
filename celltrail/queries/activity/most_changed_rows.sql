-- The hundred ids with the most changed cells.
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
)
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, id))::INTEGER AS rank,
    id,
    count(*) AS changed_cells,
    count(DISTINCT version) AS changing_updates,
    max(version) AS last_version
FROM cells
WHERE old <> new
GROUP BY id
QUALIFY rank <= 100
