-- The cells of a profile that differ, gathered per pair of rows. The run time is left out.
WITH profiles AS (
    SELECT *, false AS is_new FROM profiles_old
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM profiles_new
),
cells AS MATERIALIZED (
    UNPIVOT (
        SELECT
            profile_id,
            is_new,
            row_number() OVER () AS image,
            COLUMNS(['email', 'credits', 'balance', 'active', 'campus'])::VARCHAR
        FROM profiles
    ) ON email, credits, balance, active, campus INTO NAME variable VALUE text
),
differences AS (
    SELECT
        profile_id,
        [o.image, n.image] AS pair,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM cells o
    JOIN cells n USING (profile_id, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
)
SELECT profile_id, coalesce(COLUMNS(['email', 'credits', 'balance', 'active', 'campus']), '')
FROM differences PIVOT (first(value) FOR variable IN ('email', 'credits', 'balance', 'active', 'campus'))
