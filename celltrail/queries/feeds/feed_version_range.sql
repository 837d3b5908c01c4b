-- The changes to students between two versions.
SELECT * FROM student_feed WHERE _commit_version BETWEEN 20000000 AND 60000000
