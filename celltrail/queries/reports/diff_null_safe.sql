-- The cells that differ between an early and the latest version, nulls included.
WITH commits AS (
    SELECT id, _commit_version AS version, _commit_timestamp AS commit_time, name, grade, year, age,
        _change_type IN ('insert', 'update_postimage') AS present
    FROM student_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, _commit_version
        ORDER BY present DESC, name DESC NULLS LAST, grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
earlier AS (
    SELECT *
    FROM commits
    WHERE version <= 10000000
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
),
latest AS (
    SELECT *
    FROM commits
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
),
cells AS (
    SELECT
        id,
        unnest([
            {variable: 'grade', differs: o.grade IS DISTINCT FROM n.grade,
             old: o.grade::VARCHAR, new: n.grade::VARCHAR},
            {variable: 'year', differs: o.year IS DISTINCT FROM n.year, old: o.year::VARCHAR, new: n.year::VARCHAR},
            {variable: 'age', differs: o.age IS DISTINCT FROM n.age, old: o.age::VARCHAR, new: n.age::VARCHAR}
        ], recursive := true)
    FROM earlier o
    JOIN latest n USING (id)
)
SELECT
    id,
    variable,
    coalesce(old, 'NULL') || ' -> ' || coalesce(new, 'NULL') AS value,
    CASE WHEN old IS NULL THEN 'set' WHEN new IS NULL THEN 'cleared' ELSE 'changed' END AS kind
FROM cells
WHERE differs
