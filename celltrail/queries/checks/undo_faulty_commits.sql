-- The cells last altered by a faulty commit that still hold what it wrote.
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
            {variable: 'grade', differs: o.grade IS DISTINCT FROM n.grade,
             old: o.grade::VARCHAR, new: n.grade::VARCHAR, number: n.grade::DOUBLE},
            {variable: 'year', differs: o.year IS DISTINCT FROM n.year,
             old: o.year::VARCHAR, new: n.year::VARCHAR, number: n.year::DOUBLE},
            {variable: 'age', differs: o.age IS DISTINCT FROM n.age,
             old: o.age::VARCHAR, new: n.age::VARCHAR, number: n.age::DOUBLE}
        ], recursive := true)
    FROM updates
),
last_changes AS (
    SELECT * FROM cells WHERE differs QUALIFY version = max(version) OVER (PARTITION BY id, variable)
),
last_rows AS (
    SELECT *
    FROM student_feed
    QUALIFY _change_type IN ('insert', 'update_postimage')
        AND _commit_version = max(_commit_version) OVER (PARTITION BY id)
),
held AS (
    SELECT
        id,
        unnest([
            {variable: 'grade', number: grade::DOUBLE},
            {variable: 'year', number: year::DOUBLE},
            {variable: 'age', number: age::DOUBLE}
        ], recursive := true)
    FROM last_rows
)
SELECT id, variable, version, new AS bad_value, old AS restored_value
FROM last_changes c
SEMI JOIN held h ON h.id = c.id AND h.variable = c.variable AND h.number IS NOT DISTINCT FROM c.number
WHERE version IN (SELECT version FROM commit_log WHERE table_name = 'students' AND is_faulty)
