-- The changed cells between each student's oldest and newest records in a range.
WITH changes AS (
    SELECT * FROM student_feed WHERE _commit_version BETWEEN 20000000 AND 60000000
),
ends AS (
    SELECT f.*
    FROM changes f
    JOIN (
        SELECT id, min(_commit_timestamp) AS earliest, max(_commit_timestamp) AS latest
        FROM changes
        GROUP BY ALL
    ) USING (id)
    WHERE (_commit_timestamp = earliest AND _change_type IN ('insert', 'update_preimage'))
       OR (_commit_timestamp = latest AND _change_type IN ('insert', 'update_postimage'))
),
cells AS (
    UNPIVOT (
        SELECT
            id,
            _change_type = 'update_postimage' AS is_new,
            COLUMNS(['grade', 'year', 'age'])::VARCHAR
        FROM ends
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
SELECT id, variable, value FROM differences
