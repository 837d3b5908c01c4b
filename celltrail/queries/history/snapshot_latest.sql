-- Each id's state after its last commit.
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
)
SELECT id, name, grade, year, age, version FROM latest
