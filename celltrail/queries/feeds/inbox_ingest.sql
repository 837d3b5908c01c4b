-- The outcome and the values of every delivered line.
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
typed AS (
    SELECT
        line_id,
        doc,
        CASE WHEN json_type(doc, 'id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'id' AS BIGINT) END AS id,
        doc ->> 'name' AS name,
        CASE WHEN json_type(doc, 'grade') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'grade' AS DOUBLE) END AS grade,
        CASE WHEN json_type(doc, 'year') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'year' AS INTEGER) END AS year,
        CASE WHEN json_type(doc, 'age') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'age' AS INTEGER) END AS age,
        doc ->> '_change_type' AS _change_type,
        CASE WHEN json_type(doc, '_commit_version') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '_commit_version' AS BIGINT) END AS _commit_version,
        commit_time AS _commit_timestamp
    FROM timed
),
good AS (
    SELECT * EXCLUDE (doc)
    FROM typed
    WHERE _change_type IN ('insert', 'delete', 'update_preimage', 'update_postimage')
      AND _commit_version IS NOT NULL
      AND _commit_timestamp IS NOT NULL
      AND (id IS NOT NULL OR (doc ->> 'id') IS NULL)
      AND (isfinite(grade) OR (doc ->> 'grade') IS NULL)
      AND (year IS NOT NULL OR (doc ->> 'year') IS NULL)
      AND (age IS NOT NULL OR (doc ->> 'age') IS NULL)
)
SELECT
    line_id,
    CASE
        WHEN good.line_id IS NULL THEN 'rejected'
        WHEN line_id > min(line_id) OVER same_values THEN 'duplicate'
        ELSE 'accepted'
    END AS status,
    good.* EXCLUDE (line_id)
FROM feed_inbox
LEFT JOIN good USING (line_id)
WINDOW same_values AS (PARTITION BY id, name, grade, year, age, _change_type, _commit_version, _commit_timestamp)
