-- The null and repeated keys of three snapshots.
SELECT
    'student_copy' AS source,
    id AS key_value,
    count(*) AS row_count,
    count(DISTINCT row(grade, year, age)) AS variants
FROM student_copy
GROUP BY id
HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT
    'profiles_old' AS source,
    profile_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT row(email, credits, balance, active)) AS variants
FROM profiles_old
GROUP BY profile_id
HAVING profile_id IS NULL OR count(*) > 1
UNION ALL
SELECT
    'profiles_new' AS source,
    profile_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT row(email, credits, balance, active)) AS variants
FROM profiles_new
GROUP BY profile_id
HAVING profile_id IS NULL OR count(*) > 1
