-- Per month and column: the single updates that changed, filled or cleared it.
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
        date_trunc('month', timezone('UTC', commit_time))::DATE AS month,
        unnest([
            {variable: 'name', differs: o.name <> n.name, was_null: o.name IS NULL, is_null: n.name IS NULL},
            {variable: 'grade', differs: o.grade <> n.grade, was_null: o.grade IS NULL, is_null: n.grade IS NULL},
            {variable: 'year', differs: o.year <> n.year, was_null: o.year IS NULL, is_null: n.year IS NULL},
            {variable: 'age', differs: o.age <> n.age, was_null: o.age IS NULL, is_null: n.age IS NULL}
        ], recursive := true)
    FROM updates
)
SELECT
    month,
    variable,
    count(*) AS updates,
    count(*) FILTER (differs) AS changed,
    count(*) FILTER (was_null AND NOT is_null) AS filled,
    count(*) FILTER (is_null AND NOT was_null) AS cleared
FROM cells
GROUP BY ALL
