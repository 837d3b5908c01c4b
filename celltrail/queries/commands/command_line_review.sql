-- The changed cells and keys of every tracked column, from each feed's largest update on.
WITH feeds AS (
    SELECT 'students' AS table_name, [id::VARCHAR] AS row_key, _change_type, _commit_version, _commit_timestamp,
        [grade::VARCHAR, year::VARCHAR, age::VARCHAR] AS texts
    FROM student_feed
    UNION ALL
    SELECT 'enrollments', [student_id::VARCHAR, course_code], _change_type, _commit_version, _commit_timestamp,
        [status, fee::VARCHAR, paid::VARCHAR, due_on::VARCHAR, remark]
    FROM enrollment_feed
),
tracked AS (
    SELECT table_name, unnest(names) AS variable, generate_subscripts(names, 1) AS place
    FROM (VALUES
        ('students', ['grade', 'year', 'age']),
        ('enrollments', ['status', 'fee', 'paid', 'due_on', 'remark']),
        ('profiles', ['email', 'credits', 'balance', 'active', 'campus'])) AS spec (table_name, names)
),
starts AS (
    SELECT table_name, _commit_version AS start_version
    FROM feeds
    GROUP BY table_name, _commit_version
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_name ORDER BY count_if(_change_type = 'update_postimage') DESC, _commit_version)
),
bounded AS (
    SELECT *,
        _commit_timestamp = min(_commit_timestamp) OVER same_key AS is_first,
        _commit_timestamp = max(_commit_timestamp) OVER same_key AS is_last
    FROM feeds JOIN starts USING (table_name)
    WHERE _commit_version >= start_version
    WINDOW same_key AS (PARTITION BY table_name, row_key)
),
images AS (
    SELECT table_name, row_key, _change_type = 'update_postimage' AS is_new, texts
    FROM bounded
    WHERE (is_first AND _change_type IN ('insert', 'update_preimage'))
       OR (is_last AND _change_type IN ('insert', 'update_postimage'))
    UNION ALL
    SELECT 'profiles', [profile_id::VARCHAR], false, [email, credits::VARCHAR, balance::VARCHAR, active::VARCHAR, NULL]
    FROM profiles_old
    UNION ALL
    SELECT 'profiles', [profile_id::VARCHAR], true, [email, credits::VARCHAR, balance::VARCHAR, active::VARCHAR, campus]
    FROM profiles_new
),
cells AS (
    SELECT table_name, row_key, is_new, unnest(texts) AS text, generate_subscripts(texts, 1) AS place
    FROM images
    WHERE list_count(row_key) = len(row_key)
),
changes AS (
    SELECT table_name, place, row_key
    FROM cells o
    JOIN cells n USING (table_name, row_key, place)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT table_name, variable, start_version, count(row_key) AS changed_cells, count(DISTINCT row_key) AS changed_keys
FROM tracked
LEFT JOIN starts USING (table_name)
LEFT JOIN changes USING (table_name, place)
GROUP BY ALL
