-- Each day's net cells, once from the lines that came in time and once from all.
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
        received_at,
        doc,
        CASE WHEN json_type(doc, 'id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'id' AS BIGINT) END AS id,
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
      AND id IS NOT NULL
      AND (isfinite(grade) OR (doc ->> 'grade') IS NULL)
      AND (year IS NOT NULL OR (doc ->> 'year') IS NULL)
      AND (age IS NOT NULL OR (doc ->> 'age') IS NULL)
),
editions AS (
    SELECT *, timezone('UTC', _commit_timestamp)::DATE AS day,
        unnest(if(timezone('UTC', received_at)::DATE <= day, ['issued', 'corrected'], ['corrected'])) AS edition
    FROM good
),
candidates AS (
    SELECT *, _change_type = 'update_postimage' AS is_new
    FROM editions
    WINDOW same_row AS (PARTITION BY edition, day, id)
    QUALIFY _change_type <> 'delete'
        AND _commit_version = if(is_new, max(_commit_version) OVER same_row, min(_commit_version) OVER same_row)
),
images AS (
    SELECT * FROM candidates
    QUALIFY 1 = row_number() OVER (PARTITION BY edition, day, id, is_new ORDER BY grade DESC, year DESC, age DESC)
),
cells AS (
    UNPIVOT (
        SELECT edition, day, id, is_new, COLUMNS(['year', 'age'])::VARCHAR,
            -- Reports write 1e+30 as 1.0E30.
            replace(regexp_replace(grade::VARCHAR, '^(\d)e', '\1.0e'), 'e+', 'E') AS grade
        FROM images)
    ON grade, year, age INTO NAME variable VALUE text
)
SELECT
    day,
    id,
    variable,
    max(if(edition = 'issued', o.text || ' -> ' || n.text, '')) AS issued_value,
    max(if(edition = 'corrected', o.text || ' -> ' || n.text, '')) AS corrected_value
FROM cells o
JOIN cells n USING (edition, day, id, variable)
WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
GROUP BY ALL
