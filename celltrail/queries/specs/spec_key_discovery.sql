-- Counts every set of candidates, and keeps the minimal ones that nearly identify a row.
WITH combinations AS (
    SELECT 255 - grouping(profile_id, full_name, email, credits, balance, active, born_on, campus) AS bits
    FROM profiles_new
    GROUP BY CUBE (profile_id, full_name, email, credits, balance, active, born_on, campus)
),
qualifying AS (
    SELECT bits, count(combinations.bits) AS distinct_values
    FROM range(1, 256) sets(bits)
    LEFT JOIN combinations USING (bits)
    GROUP BY bits
    QUALIFY 100 * distinct_values >= 99 * max(distinct_values) OVER ()
)
SELECT
    array_to_string(list_filter(
        ['profile_id', 'full_name', 'email', 'credits', 'balance', 'active', 'born_on', 'campus'],
        lambda name, place: (bits >> (8 - place)) & 1 = 1
    ), ',') AS key_columns,
    bit_count(bits)::INTEGER AS column_count,
    distinct_values
FROM qualifying q
WHERE NOT EXISTS (SELECT 1 FROM qualifying part WHERE part.bits <> q.bits AND part.bits & q.bits = part.bits)
