-- The rows left over when equal ones cancel.
WITH gone AS (
    SELECT profile_id, email, credits, balance, active FROM profiles_old
    EXCEPT ALL
    SELECT profile_id, email, credits, balance, active FROM profiles_new
),
come AS (
    SELECT profile_id, email, credits, balance, active FROM profiles_new
    EXCEPT ALL
    SELECT profile_id, email, credits, balance, active FROM profiles_old
),
updated AS (
    SELECT profile_id FROM gone GROUP BY ALL HAVING count(*) = 1
    INTERSECT
    SELECT profile_id FROM come GROUP BY ALL HAVING count(*) = 1
)
SELECT *, CASE WHEN profile_id IN (FROM updated) THEN 'update_preimage' ELSE 'delete' END AS _change_type
FROM gone
UNION ALL
SELECT *, CASE WHEN profile_id IN (FROM updated) THEN 'update_postimage' ELSE 'insert' END
FROM come
