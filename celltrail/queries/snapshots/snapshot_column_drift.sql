-- Each column's fate, and its null and filled counts in both snapshots.
WITH old_columns AS (
    SELECT column_name, column_type, (SELECT count(*) FROM profiles_old) - old_filled AS old_nulls, old_filled
    FROM (DESCRIBE profiles_old)
    JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM profiles_old) ON COLUMNS(*) INTO NAME column_name VALUE old_filled
    ) USING (column_name)
),
new_columns AS (
    SELECT column_name, column_type, (SELECT count(*) FROM profiles_new) - new_filled AS new_nulls, new_filled
    FROM (DESCRIBE profiles_new)
    JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM profiles_new) ON COLUMNS(*) INTO NAME column_name VALUE new_filled
    ) USING (column_name)
)
SELECT
    column_name,
    CASE
        WHEN n.column_type IS NULL THEN 'dropped'
        WHEN o.column_type IS NULL THEN 'added'
        WHEN o.column_type <> n.column_type THEN 'retyped'
        ELSE 'kept'
    END AS status,
    old_nulls, old_filled, new_nulls, new_filled
FROM old_columns o
FULL JOIN new_columns n USING (column_name)
