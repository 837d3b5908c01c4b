-- The changed cells that are more than noise.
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
            {variable: 'email', text: email, amount: NULL, number: NULL},
            {variable: 'balance', text: balance::VARCHAR, amount: balance, number: NULL},
            {variable: 'rating', text: rating_text, amount: NULL, number: rating}
        ], recursive := true)
    FROM written
)
SELECT profile_id, variable, format('{} -> {}', o.text, n.text) AS value
FROM cells o
JOIN cells n USING (profile_id, variable)
WHERE n.is_new AND NOT o.is_new
  AND CASE variable
    WHEN 'balance' THEN abs(o.amount - n.amount) > 0.01
    WHEN 'rating' THEN o.number <> n.number AND abs(o.number - n.number) > 0.000001
    ELSE translate(trim(o.text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      <> translate(trim(n.text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  END
