-- For every linked id, all the ids that it can reach.
WITH RECURSIVE one_sided AS (
    SELECT DISTINCT *
    FROM student_feed
    WHERE id IS NOT NULL AND _change_type IN ('update_preimage', 'update_postimage')
    QUALIFY count(DISTINCT _change_type) OVER (PARTITION BY id, _commit_version) = 1
),
links AS (
    SELECT o.id AS id, n.id AS other
    FROM one_sided o
    JOIN one_sided n ON o._commit_version = n._commit_version AND o._change_type <> n._change_type
     AND o.name IS NOT DISTINCT FROM n.name
     AND o.grade IS NOT DISTINCT FROM n.grade
     AND o.year IS NOT DISTINCT FROM n.year
     AND o.age IS NOT DISTINCT FROM n.age
),
reachable AS (
    SELECT id, other FROM links
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT id, min(other) AS lineage_id, count(*) AS lineage_size FROM reachable GROUP BY id
