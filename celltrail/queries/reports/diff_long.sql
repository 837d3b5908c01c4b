-- Every cell of the recent pairs that have a change.
WITH cells AS MATERIALIZED (
    UNPIVOT (
        SELECT
            id,
            _change_type = 'update_postimage' AS is_new,
            row_number() OVER () AS image,
            COLUMNS(['grade', 'year', 'age'])::VARCHAR
        FROM student_feed
        WHERE _commit_version >= 80000000 AND _change_type <> 'delete'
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
),
wide AS (
    SELECT id, coalesce(COLUMNS(['grade', 'year', 'age']), '')
    FROM differences PIVOT (first(value) FOR variable IN ('grade', 'year', 'age'))
)
SELECT id, variable, value
FROM wide UNPIVOT (value FOR variable IN (grade, year, age))
