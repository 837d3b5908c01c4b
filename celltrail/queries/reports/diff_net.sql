-- Each student's first old image against the last new one.
WITH changes AS (
    SELECT * FROM student_feed WHERE _commit_version >= 2
),
bounds AS (
    SELECT id, min(_commit_version) AS first_version, max(_commit_version) AS last_version
    FROM changes
    GROUP BY ALL
),
old_images AS (
    SELECT *
    FROM changes
    JOIN bounds USING (id)
    WHERE _commit_version = first_version AND _change_type IN ('insert', 'update_preimage')
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
new_images AS (
    SELECT *
    FROM changes
    JOIN bounds USING (id)
    WHERE _commit_version = last_version AND _change_type = 'update_postimage'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
images AS (
    SELECT *, false AS is_new FROM old_images
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM new_images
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
