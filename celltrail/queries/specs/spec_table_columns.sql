-- Each table's columns by role.
SELECT
    table_name,
    coalesce(string_agg(column_name, ',' ORDER BY column_pos, column_name)
        FILTER (is_key AND NOT is_ignore), '') AS key_columns,
    coalesce(string_agg(column_name, ',' ORDER BY column_pos, column_name)
        FILTER (NOT is_key AND NOT is_ignore), '') AS tracked_columns,
    coalesce(string_agg(column_name, ',' ORDER BY column_pos, column_name)
        FILTER (is_ignore), '') AS ignored_columns
FROM column_spec
GROUP BY table_name
