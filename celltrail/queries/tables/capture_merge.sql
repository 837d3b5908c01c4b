-- The deletes, updates and inserts that each id's last edit causes.
WITH winners AS (
    SELECT id, name, grade, year, age, is_deleted IS TRUE AS removes
    FROM student_intake
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC NULLS LAST, row_id DESC) = 1
),
updates AS (
    SELECT o, n
    FROM student_copy o
    JOIN winners n USING (id)
    WHERE NOT removes
      AND (o.name IS DISTINCT FROM n.name OR o.grade IS DISTINCT FROM n.grade
        OR o.year IS DISTINCT FROM n.year OR o.age IS DISTINCT FROM n.age)
),
images AS (
    SELECT c.*, 'delete' AS _change_type FROM student_copy c JOIN winners USING (id) WHERE removes
    UNION ALL
    SELECT o.id, o.name, o.grade, o.year, o.age, 'update_preimage' FROM updates
    UNION ALL
    SELECT n.id, n.name, n.grade, n.year, n.age, 'update_postimage' FROM updates
    UNION ALL
    SELECT id, name, grade, year, age, 'insert' FROM winners ANTI JOIN student_copy USING (id) WHERE NOT removes
)
SELECT *, 45000001::BIGINT AS _commit_version, TIMESTAMPTZ '2024-07-21 00:00:00+00' AS _commit_timestamp
FROM images
