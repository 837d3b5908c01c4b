-- The runs of commits in which a student is present with the same tracked values.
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
starts AS (
    SELECT *
    FROM commits
    WINDOW w AS (PARTITION BY id ORDER BY version)
    QUALIFY present IS DISTINCT FROM lag(present) OVER w
         OR grade IS DISTINCT FROM lag(grade) OVER w
         OR year IS DISTINCT FROM lag(year) OVER w
         OR age IS DISTINCT FROM lag(age) OVER w
)
SELECT
    id,
    version AS from_version,
    lead(version) OVER (PARTITION BY id ORDER BY version) AS to_version,
    grade, year, age
FROM starts
QUALIFY present
