-- The differing pairs of update images, per valid draft and tracked column.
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
),
specs AS (
    SELECT
        draft_id,
        table_name,
        list(column_name) FILTER (is_key) AS keys,
        list(column_name) FILTER (NOT is_key AND NOT is_ignore) AS tracked
    FROM drafts
    JOIN findings USING (draft_id, table_name)
    WHERE len(problems) = 0
    GROUP BY ALL
),
images AS (
    SELECT
        'students' AS table_name, _change_type, _commit_version,
        MAP {
            'id': id::VARCHAR,
            'name': name::VARCHAR,
            'grade': grade::VARCHAR,
            'year': year::VARCHAR,
            'age': age::VARCHAR
        } AS image
    FROM student_feed
    UNION ALL
    SELECT
        'enrollments' AS table_name, _change_type, _commit_version,
        MAP {
            'student_id': student_id::VARCHAR,
            'course_code': course_code::VARCHAR,
            'status': status::VARCHAR,
            'fee': fee::VARCHAR,
            'paid': paid::VARCHAR,
            'due_on': due_on::VARCHAR,
            'remark': remark::VARCHAR,
            'synced_at': synced_at::VARCHAR
        } AS image
    FROM enrollment_feed
),
cells AS (
    SELECT draft_id, table_name, _change_type, _commit_version, row_key, variable, image[variable] AS value
    FROM (
        SELECT *, list_transform(keys, lambda key: image[key]) AS row_key, unnest(tracked) AS variable
        FROM specs
        JOIN images USING (table_name)
    )
    WHERE list_count(row_key) = len(row_key)
),
counts AS (
    SELECT draft_id, table_name, variable, count(*) AS changed_pairs
    FROM cells o
    JOIN cells n USING (draft_id, table_name, _commit_version, row_key, variable)
    WHERE o._change_type = 'update_preimage' AND n._change_type = 'update_postimage' AND o.value <> n.value
    GROUP BY ALL
)
SELECT draft_id, table_name, variable, coalesce(changed_pairs, 0) AS changed_pairs
FROM (SELECT draft_id, table_name, unnest(tracked) AS variable FROM specs)
LEFT JOIN counts USING (draft_id, table_name, variable)
