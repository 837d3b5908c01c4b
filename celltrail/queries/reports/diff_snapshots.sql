-- Each student as first loaded against the latest state.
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
loaded AS (
    SELECT *
    FROM commits
    WHERE version <= 1
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
),
latest AS (
    SELECT *
    FROM commits
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
),
images AS (
    SELECT *, false AS is_new FROM loaded
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM latest
),
cells AS (
    UNPIVOT (
        SELECT
            id,
            is_new,
            COLUMNS(['grade', 'year', 'age'])::VARCHAR
        FROM images
    ) ON grade, year, age INTO NAME variable VALUE text
),
differences AS (
    SELECT
        id,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM cells o
    JOIN cells n USING (id, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT id, coalesce(COLUMNS(['grade', 'year', 'age']), '')
FROM differences PIVOT (first(value) FOR variable IN ('grade', 'year', 'age'))
