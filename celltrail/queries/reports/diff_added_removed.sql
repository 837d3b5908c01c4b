-- The students added, removed or updated between two versions.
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
    WHERE version <= 20000000
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
),
later AS (
    SELECT *
    FROM commits
    WHERE version <= 70000000
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
)
SELECT
    id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'updated' END AS kind,
    o.grade AS old_grade, n.grade AS new_grade,
    o.year AS old_year, n.year AS new_year,
    o.age AS old_age, n.age AS new_age
FROM earlier o
FULL JOIN later n USING (id)
WHERE o.id IS NULL OR n.id IS NULL OR o.grade <> n.grade OR o.year <> n.year OR o.age <> n.age
