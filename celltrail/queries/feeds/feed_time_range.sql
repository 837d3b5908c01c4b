-- The changes to students between two times.
SELECT *
FROM student_feed
WHERE _commit_timestamp BETWEEN TIMESTAMPTZ '2024-05-05 00:00:00+00' AND TIMESTAMPTZ '2024-09-07 00:00:00+00'
