-- The lag of the delivered lines per UTC commit day.
WITH documents AS (
    SELECT line_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM feed_inbox
),
timed AS (
    SELECT
        *,
        try_strptime(doc ->> '_commit_timestamp', '%Y-%m-%dT%H:%M:%S.%gZ') AS clock,
        CASE
            WHEN strftime(clock, '%Y-%m-%dT%H:%M:%S.%gZ') = (doc ->> '_commit_timestamp') THEN timezone('UTC', clock)
        END AS commit_time
    FROM documents
),
lags AS (
    SELECT
        timezone('UTC', commit_time)::DATE AS commit_day,
        floor((epoch_us(received_at) - epoch_us(commit_time)) / 1000)::BIGINT AS lag_ms
    FROM timed
    WHERE commit_time IS NOT NULL
)
SELECT commit_day, count(*) AS lines, count(*) FILTER (lag_ms > 3600000) AS late_lines, max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY commit_day
