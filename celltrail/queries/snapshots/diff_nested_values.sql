-- The struct fields, list elements and map entries that differ.
WITH pairs AS (
    SELECT profile_id, o, n
    FROM profiles_old o
    JOIN profiles_new n USING (profile_id)
),
leaves AS (
    SELECT profile_id, 'address.street' AS path, o.address.street AS old_value, n.address.street AS new_value FROM pairs
    UNION ALL
    SELECT profile_id, 'address.town', o.address.town, n.address.town FROM pairs
    UNION ALL
    SELECT profile_id, 'address.zip', o.address.zip::VARCHAR, n.address.zip::VARCHAR FROM pairs
    UNION ALL
    SELECT profile_id, 'tags[' || i || ']', o.tags[i + 1], n.tags[i + 1]
    FROM (SELECT *, unnest(range(greatest(len(o.tags), len(n.tags)))) AS i FROM pairs)
    UNION ALL
    SELECT profile_id, 'quotas[' || k || ']', o.quotas[k]::VARCHAR, n.quotas[k]::VARCHAR
    FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(o.quotas), map_keys(n.quotas)))) AS k FROM pairs)
)
SELECT * FROM leaves WHERE old_value IS DISTINCT FROM new_value
