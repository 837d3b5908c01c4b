-- Each commit's old images against the state after the commit before it.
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
steps AS (
    SELECT id, version, lag(commits) OVER (PARTITION BY id ORDER BY version) AS prior FROM commits
),
old_images AS (
    SELECT *, _commit_version AS version FROM student_feed WHERE _change_type IN ('delete', 'update_preimage')
),
compared AS (
    SELECT
        id,
        version,
        prior.version AS previous_version,
        prior.present IS TRUE AS was_present,
        count(o.id) > 0 AS has_old_image,
        bool_or(o.name IS DISTINCT FROM prior.name OR o.grade IS DISTINCT FROM prior.grade
            OR o.year IS DISTINCT FROM prior.year OR o.age IS DISTINCT FROM prior.age) AS differs
    FROM steps
    LEFT JOIN old_images o USING (id, version)
    GROUP BY ALL
)
SELECT
    id,
    version,
    CASE
        WHEN has_old_image AND NOT was_present THEN 'no_prior_row'
        WHEN was_present AND NOT has_old_image THEN 'overwrites_live_row'
        WHEN was_present AND differs THEN 'stale_image'
    END AS problem,
    previous_version
FROM compared
WHERE problem IS NOT NULL
