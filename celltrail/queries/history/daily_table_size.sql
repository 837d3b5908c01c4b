-- The ids live at each day's end, against those of the day before.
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
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', _commit_timestamp)::DATE AS day FROM student_feed)
),
spells AS (
    SELECT
        id,
        timezone('UTC', commit_time)::DATE AS from_day,
        lead(timezone('UTC', commit_time)::DATE) OVER (PARTITION BY id ORDER BY version) AS to_day
    FROM commits
    QUALIFY present
),
live AS (
    SELECT day, id FROM days JOIN spells ON day >= from_day AND day < coalesce(to_day, 'infinity')
),
moves AS (
    SELECT day, today.id AS today, yesterday.id AS yesterday
    FROM live today
    FULL JOIN (SELECT day + 1 AS day, id FROM live) yesterday USING (day, id)
)
SELECT
    day,
    count(today) AS live_ids,
    count(today) FILTER (yesterday IS NULL) AS added,
    count(yesterday) FILTER (today IS NULL) AS removed
FROM days
LEFT JOIN moves USING (day)
GROUP BY day
