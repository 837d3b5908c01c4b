-- What is left of two biographies without their common beginning and ending.
WITH pairs AS (
    SELECT profile_id, o.bio AS old, n.bio AS new, least(length(o.bio), length(n.bio)) AS shorter,
        string_split(o.bio, '') AS a, string_split(n.bio, '') AS b
    FROM profiles_old o
    JOIN profiles_new n USING (profile_id)
    WHERE o.bio <> n.bio
),
beginnings AS (
    SELECT *, coalesce(list_filter(range(shorter), lambda i: a[i + 1] <> b[i + 1])[1], shorter) AS head
    FROM pairs
),
endings AS (
    SELECT
        *,
        coalesce(list_filter(range(shorter - head), lambda i: a[-i - 1] <> b[-i - 1])[1], shorter - head) AS tail
    FROM beginnings
)
SELECT
    profile_id,
    (head + 1)::INTEGER AS start_pos,
    substring(old, head + 1, length(old) - head - tail) AS removed,
    substring(new, head + 1, length(new) - head - tail) AS added
FROM endings
