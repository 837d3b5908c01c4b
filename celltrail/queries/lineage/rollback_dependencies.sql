-- The shortest chain to every commit that builds on the range.
WITH RECURSIVE touches AS (
    SELECT DISTINCT student_id, course_code, _commit_version AS version
    FROM enrollment_feed
    WHERE student_id IS NOT NULL AND course_code IS NOT NULL
),
edges AS (
    SELECT DISTINCT version, lead(version) OVER (PARTITION BY student_id, course_code ORDER BY version) AS dependent
    FROM touches
    QUALIFY dependent IS NOT NULL
),
chains AS (
    SELECT _commit_version AS version, 0 AS hops
    FROM enrollment_feed
    WHERE _commit_version BETWEEN 70000000 AND 70009999
    UNION
    SELECT dependent, hops + 1 FROM chains JOIN edges USING (version)
)
SELECT version, min(hops) AS hops FROM chains GROUP BY version
