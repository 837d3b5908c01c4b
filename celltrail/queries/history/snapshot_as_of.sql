-- Each id's state at three versions.
WITH commits AS (
    SELECT id, _commit_version AS version, _commit_timestamp AS commit_time, name, grade, year, age,
        _change_type IN ('insert', 'update_postimage') AS present
    FROM student_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, _commit_version
        ORDER BY present DESC, name DESC NULLS LAST, grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
)
SELECT as_of_version, id, name, grade, year, age
FROM (SELECT unnest([10000000, 40000000, 70000000])::BIGINT AS as_of_version)
JOIN commits ON version <= as_of_version
QUALIFY present AND version = max(version) OVER (PARTITION BY as_of_version, id)
