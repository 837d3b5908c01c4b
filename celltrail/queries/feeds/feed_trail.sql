-- Every feed row with its rank in both listings.
SELECT
    *,
    rank() OVER (ORDER BY id NULLS FIRST, _commit_version) AS oldest_first,
    rank() OVER (ORDER BY id NULLS FIRST, _commit_timestamp DESC) AS newest_first
FROM student_feed
