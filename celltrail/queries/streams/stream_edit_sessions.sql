-- Each student's postimages, cut wherever more than 24 hours pass.
WITH edits AS (
    SELECT DISTINCT id, _commit_version AS version, _commit_timestamp AS commit_time
    FROM student_feed
    WHERE id IS NOT NULL AND _change_type = 'update_postimage'
),
pauses AS (
    SELECT *, epoch_us(commit_time) - lag(epoch_us(commit_time)) OVER (PARTITION BY id ORDER BY version) AS pause
    FROM edits
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 86400000000) OVER (PARTITION BY id ORDER BY version) AS session
    FROM pauses
)
SELECT
    id,
    min(commit_time) AS first_time,
    max(commit_time) AS last_time,
    min(version) AS first_version,
    max(version) AS last_version,
    count(*) AS commits
FROM numbered
GROUP BY id, session
