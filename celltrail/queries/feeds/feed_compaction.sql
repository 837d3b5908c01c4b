-- A snapshot as inserts, followed by the distinct later rows.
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
base AS (
    SELECT *
    FROM commits
    WHERE version <= 60000000
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
)
SELECT
    id, name, grade, year, age,
    'insert' AS _change_type,
    60000000::BIGINT AS _commit_version,
    TIMESTAMPTZ '2024-09-07 00:00:00+00' AS _commit_timestamp
FROM base
UNION ALL
SELECT DISTINCT * FROM student_feed WHERE _commit_version > 60000000
