-- Every problem of every draft spec.
WITH known AS (
    SELECT 'students' AS table_name, column_name FROM (DESCRIBE student_feed)
    UNION ALL
    SELECT 'enrollments', column_name FROM (DESCRIBE enrollment_feed)
),
drafts AS (
    SELECT
        draft_id, lower(d.table_name) AS table_name, lower(d.column_name) AS column_name, is_key, is_ignore,
        coalesce(k.column_name NOT IN ('_change_type', '_commit_version', '_commit_timestamp'), false) AS is_known
    FROM spec_drafts d
    LEFT JOIN known k ON k.table_name = lower(d.table_name) AND k.column_name = lower(d.column_name)
),
findings AS (
    SELECT
        draft_id,
        table_name,
        CASE WHEN table_name IN ('students', 'enrollments') THEN list_distinct([
            CASE WHEN bool_or(column_name IS NULL OR is_key IS NULL OR is_ignore IS NULL) THEN 'null_field' END,
            CASE WHEN bool_or(column_name IS NOT NULL AND NOT is_known) THEN 'unknown_column' END,
            CASE WHEN count(column_name) > count(DISTINCT column_name) THEN 'repeated_column' END,
            CASE WHEN bool_or(is_key AND is_ignore) THEN 'ignored_key' END,
            CASE WHEN count(*) FILTER (is_key) = 0 THEN 'no_key' END,
            CASE WHEN count(*) FILTER (NOT is_key AND NOT is_ignore) = 0 THEN 'no_tracked' END
        ]) ELSE ['unknown_table'] END AS problems
    FROM drafts
    GROUP BY draft_id, table_name
)
SELECT draft_id, table_name, unnest(CASE WHEN len(problems) = 0 THEN ['ok'] ELSE problems END) AS problem
FROM findings
