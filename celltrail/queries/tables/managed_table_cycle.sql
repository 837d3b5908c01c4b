-- The cells that the update alters, gathered per pair of rows. The run time is left out.
WITH matching AS (
    SELECT * FROM student_copy WHERE starts_with(name, 'T')
),
promoted AS (
    SELECT * REPLACE (grade + 1 AS grade, year + 1 AS year) FROM matching
),
images AS (
    SELECT *, false AS is_new FROM matching
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM promoted
),
cells AS MATERIALIZED (
    UNPIVOT (
        SELECT
            id,
            is_new,
            row_number() OVER () AS image,
            COLUMNS(['grade', 'year', 'age'])::VARCHAR
        FROM images
    ) ON grade, year, age INTO NAME variable VALUE text
),
differences AS (
    SELECT
        id,
        [o.image, n.image] AS pair,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM cells o
    JOIN cells n USING (id, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT id, coalesce(COLUMNS(['grade', 'year', 'age']), '')
FROM differences PIVOT (first(value) FOR variable IN ('grade', 'year', 'age'))
