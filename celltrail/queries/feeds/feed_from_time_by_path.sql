-- The changes to enrollments from a time on.
SELECT * FROM enrollment_feed WHERE _commit_timestamp >= TIMESTAMPTZ '2024-05-05 00:00:00+00'
