-- The changed cells in columns of every scalar type. Only doubles can be equal yet written differently.
WITH profiles AS (
    SELECT *, false AS is_new FROM profiles_old
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM profiles_new
),
written AS (
    SELECT
        *,
        CASE
            WHEN isnan(rating) THEN 'NaN'
            WHEN isinf(rating) THEN replace(rating::VARCHAR, 'inf', 'Infinity')
            WHEN rating = 0 OR (abs(rating) >= 0.001 AND abs(rating) < 1e7) THEN rating::VARCHAR
            ELSE regexp_replace(printf('%.14e', rating), '(\.\d+?)0*e\+?(-?)0*(\d+)', '\1E\2\3')
        END AS rating_text
    FROM profiles
),
cells AS (
    SELECT
        profile_id,
        is_new,
        unnest([
            {variable: 'email', text: email::VARCHAR, number: NULL},
            {variable: 'credits', text: credits::VARCHAR, number: NULL},
            {variable: 'balance', text: balance::VARCHAR, number: NULL},
            {variable: 'active', text: active::VARCHAR, number: NULL},
            {variable: 'born_on', text: born_on::VARCHAR, number: NULL},
            {variable: 'seen_at', text: timezone('UTC', seen_at)::VARCHAR, number: NULL},
            {variable: 'badge', text: hex(badge), number: NULL},
            {variable: 'rating', text: rating_text, number: rating}
        ], recursive := true)
    FROM written
)
SELECT profile_id, variable, format('{} -> {}', o.text, n.text) AS value
FROM cells o
JOIN cells n USING (profile_id, variable)
WHERE n.is_new AND NOT o.is_new
  AND coalesce(o.number <> n.number, o.text <> n.text)
