-- The changes to students after the version of their copy.
SELECT * FROM student_feed WHERE _commit_version > 45000000
