-- The net changes within each of three ranges of versions.
WITH changes AS (
    SELECT *, CASE WHEN _commit_version <= 30000000 THEN 1 WHEN _commit_version <= 60000000 THEN 2 ELSE 3 END AS run_no
    FROM student_feed
),
bounds AS (
    SELECT run_no, id, min(_commit_version) AS first_version, max(_commit_version) AS last_version
    FROM changes
    GROUP BY ALL
),
old_images AS (
    SELECT *
    FROM changes
    JOIN bounds USING (run_no, id)
    WHERE _commit_version = first_version AND _change_type IN ('insert', 'update_preimage')
    QUALIFY row_number() OVER (
        PARTITION BY run_no, id ORDER BY grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
new_images AS (
    SELECT *
    FROM changes
    JOIN bounds USING (run_no, id)
    WHERE _commit_version = last_version AND _change_type = 'update_postimage'
    QUALIFY row_number() OVER (
        PARTITION BY run_no, id ORDER BY grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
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
            run_no, id,
            is_new,
            COLUMNS(['grade', 'year', 'age'])::VARCHAR
        FROM images
    ) ON grade, year, age INTO NAME variable VALUE text
),
differences AS (
    SELECT
        run_no, id,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM cells o
    JOIN cells n USING (run_no, id, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT run_no, id, variable, value FROM differences
