-- The ids on which the copy and its source disagree.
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
source AS (
    SELECT *
    FROM commits
    WHERE version <= 45000000
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
),
compared AS (
    SELECT
        id,
        count(o.id) > 0 AS in_source,
        count(n.id) AS copy_rows,
        min(concat_ws(
            ',',
            CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
            CASE WHEN o.grade IS DISTINCT FROM n.grade THEN 'grade' END,
            CASE WHEN o.year IS DISTINCT FROM n.year THEN 'year' END,
            CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END
        )) AS differing
    FROM source o
    FULL JOIN student_copy n USING (id)
    WHERE id IS NOT NULL
    GROUP BY id
),
judged AS (
    SELECT
        *,
        CASE
            WHEN copy_rows = 0 THEN 'missing'
            WHEN NOT in_source THEN 'extra'
            WHEN copy_rows > 1 THEN 'repeated'
            WHEN differing <> '' THEN 'different'
        END AS problem
    FROM compared
)
SELECT id, problem, copy_rows, CASE WHEN problem = 'different' THEN differing END AS differing_columns
FROM judged
WHERE problem IS NOT NULL
