-- The ids and versions with only one kind of update image.
SELECT
    id,
    _commit_version AS version,
    CASE min(_change_type) WHEN 'update_preimage' THEN 'update_postimage' ELSE 'update_preimage' END AS missing_type,
    min(_commit_timestamp) AS commit_time
FROM student_feed
WHERE id IS NOT NULL AND _change_type IN ('update_preimage', 'update_postimage')
GROUP BY id, _commit_version
HAVING count(DISTINCT _change_type) = 1
