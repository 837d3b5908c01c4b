-- A user's first event as an insert, and each later one as an update.
WITH writes AS (
    SELECT user_id, event_type, value, event_id + 1 AS _commit_version, ts AS _commit_timestamp
    FROM events
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_id ORDER BY ts DESC NULLS LAST, event_type DESC NULLS LAST, value DESC NULLS LAST
    ) = 1
),
steps AS (
    SELECT *, row_number() OVER w AS step, lag(event_type) OVER w AS old_type, lag(value) OVER w AS old_value
    FROM writes
    WINDOW w AS (PARTITION BY user_id ORDER BY _commit_version)
)
SELECT
    user_id, event_type, value,
    CASE WHEN step = 1 THEN 'insert' ELSE 'update_postimage' END AS _change_type,
    _commit_version, _commit_timestamp
FROM steps
UNION ALL
SELECT user_id, old_type, old_value, 'update_preimage', _commit_version, _commit_timestamp
FROM steps
WHERE step > 1
