-- The single updates that change a name.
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
)
SELECT
    id,
    version,
    'name' AS variable,
    o.name || ' -> ' || n.name AS value,
    (o.grade <> n.grade OR o.year <> n.year OR o.age <> n.age) IS TRUE AS row_reported
FROM updates
WHERE o.name <> n.name
