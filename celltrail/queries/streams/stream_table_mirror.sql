-- The greatest written image of each enrollment's last commit.
SELECT student_id, course_code, status, fee, paid, due_on, remark, synced_at, _commit_version AS version
FROM enrollment_feed
WHERE student_id IS NOT NULL AND course_code IS NOT NULL
QUALIFY _change_type IN ('insert', 'update_postimage') AND row_number() OVER (
    PARTITION BY student_id, course_code
    ORDER BY _commit_version DESC, _change_type IN ('insert', 'update_postimage') DESC,
        status DESC NULLS LAST, fee DESC NULLS LAST, paid DESC NULLS LAST,
        due_on DESC NULLS LAST, remark DESC NULLS LAST, synced_at DESC NULLS LAST
) = 1
