-- Each table's own columns, with DuckDB's type names respelled as Spark's.
WITH described AS (
    SELECT 'students' AS table_name, cid, name, type FROM pragma_table_info('student_feed')
    UNION ALL
    SELECT 'enrollments' AS table_name, cid, name, type FROM pragma_table_info('enrollment_feed')
    UNION ALL
    SELECT 'profiles' AS table_name, cid, name, type FROM pragma_table_info('profiles_new')
),
respelled AS (
    SELECT
        *,
        lower(type).replace(' with time zone', '').replace('varchar', 'string').replace('integer', 'int')
            .replace('blob', 'binary').replace(', ', ',').replace(' ', ':')
            .regexp_replace('^(.*)\[\]$', 'array<\1>').regexp_replace('^(map|struct)\((.*)\)$', '\1<\2>') AS data_type
    FROM described
    WHERE name NOT IN ('_change_type', '_commit_version', '_commit_timestamp')
)
SELECT
    r.table_name,
    name AS column_name,
    cid + 1 AS position,
    data_type,
    CASE
        WHEN s.column_name IS NULL THEN 'unlisted'
        WHEN is_ignore THEN 'ignored'
        WHEN is_key THEN 'key'
        ELSE 'tracked'
    END AS spec_role,
    'parquet' AS provider
FROM respelled r
LEFT JOIN column_spec s ON lower(s.table_name) = r.table_name AND lower(s.column_name) = lower(name)
