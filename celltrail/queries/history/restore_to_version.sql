-- The latest rows that the target lacks, and the reverse.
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
latest AS (
    SELECT *
    FROM commits
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
),
target AS (
    SELECT *
    FROM commits
    WHERE version <= 49999999
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
)
SELECT *, CASE WHEN id IN (SELECT id FROM target) THEN 'update_preimage' ELSE 'delete' END AS _change_type
FROM (SELECT id, name, grade, year, age FROM latest EXCEPT SELECT id, name, grade, year, age FROM target)
UNION ALL
SELECT *, CASE WHEN id IN (SELECT id FROM latest) THEN 'update_postimage' ELSE 'insert' END
FROM (SELECT id, name, grade, year, age FROM target EXCEPT SELECT id, name, grade, year, age FROM latest)
