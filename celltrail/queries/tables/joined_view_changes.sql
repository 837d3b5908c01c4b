-- The whole view is rebuilt for each refresh, and compared with that of the refresh before.
WITH refreshes (refresh_no, up_to) AS (
    VALUES (1, TIMESTAMPTZ '2024-05-05 00:00:00+00'), (2, TIMESTAMPTZ '2024-09-07 00:00:00+00'), (3, 'infinity')
),
students AS (
    SELECT refresh_no, id AS student_id, grade, year, _change_type IN ('insert', 'update_postimage') AS present
    FROM student_feed JOIN refreshes ON _commit_timestamp <= up_to
    QUALIFY 1 = row_number() OVER (
        PARTITION BY refresh_no, id
        ORDER BY _commit_version DESC, present DESC, name DESC, grade DESC, year DESC, age DESC)
),
enrollments AS (
    SELECT refresh_no, student_id, course_code, status, fee, _change_type IN ('insert', 'update_postimage') AS present
    FROM enrollment_feed JOIN refreshes ON _commit_timestamp <= up_to
    WHERE course_code IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY refresh_no, student_id, course_code
        ORDER BY _commit_version DESC, present DESC, status DESC, fee DESC)
),
after AS (
    SELECT refresh_no, student_id, course_code, status, fee, grade, year
    FROM enrollments JOIN students USING (refresh_no, student_id)
    WHERE enrollments.present AND students.present
),
before AS (
    SELECT * REPLACE (refresh_no + 1 AS refresh_no) FROM after WHERE refresh_no < 3
),
differences AS (
    SELECT *, true AS is_new FROM (FROM after EXCEPT FROM before)
    UNION ALL
    SELECT *, false FROM (FROM before EXCEPT FROM after)
)
SELECT
    * EXCLUDE (is_new),
    CASE count(*) OVER (PARTITION BY refresh_no, student_id, course_code)
        WHEN 1 THEN if(is_new, 'insert', 'delete')
        ELSE if(is_new, 'update_postimage', 'update_preimage')
    END AS _change_type
FROM differences
