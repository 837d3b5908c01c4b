-- The first commit after a cell's last absence or other value.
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
cells AS (
    SELECT
        id, version, present,
        unnest([
            {variable: 'grade', number: grade::DOUBLE, value: grade::VARCHAR},
            {variable: 'year', number: year::DOUBLE, value: year::VARCHAR},
            {variable: 'age', number: age::DOUBLE, value: age::VARCHAR}
        ], recursive := true)
    FROM commits
),
current_cells AS (
    SELECT * FROM cells QUALIFY present AND version = max(version) OVER (PARTITION BY id)
),
breaks AS (
    SELECT
        id,
        variable,
        c.value,
        max(h.version) FILTER (NOT h.present OR h.number IS DISTINCT FROM c.number) AS last_break
    FROM current_cells c
    JOIN cells h USING (id, variable)
    GROUP BY ALL
),
origins AS (
    SELECT id, variable, value, min(version) AS version
    FROM breaks
    JOIN commits USING (id)
    WHERE last_break IS NULL OR version > last_break
    GROUP BY ALL
)
SELECT id, variable, value, version AS since_version, user_name
FROM origins
LEFT JOIN (SELECT * FROM commit_log WHERE table_name = 'students') USING (version)
