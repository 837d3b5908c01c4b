-- The cells in which base, edit and source all differ.
WITH commits AS (
    SELECT id, _commit_version AS version, _commit_timestamp AS commit_time, name, grade, year, age,
        _change_type IN ('insert', 'update_postimage') AS present
    FROM student_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, _commit_version
        ORDER BY present DESC, name DESC NULLS LAST, grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
latest AS (
    SELECT *
    FROM commits
    QUALIFY present AND version = max(version) OVER (PARTITION BY id)
),
winners AS (
    SELECT id, name, grade, year, age, is_deleted IS TRUE AS removes
    FROM student_intake
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC NULLS LAST, row_id DESC) = 1
),
bases AS (
    SELECT *
    FROM student_copy
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY name DESC NULLS LAST, grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
triples AS (
    SELECT id, b, e, s FROM bases b JOIN winners e USING (id) JOIN latest s USING (id) WHERE NOT removes
)
SELECT id, 'grade' AS variable,
    b.grade::VARCHAR AS base_value, e.grade::VARCHAR AS edit_value, s.grade::VARCHAR AS source_value
FROM triples
WHERE b.grade IS DISTINCT FROM e.grade AND b.grade IS DISTINCT FROM s.grade AND e.grade IS DISTINCT FROM s.grade
UNION ALL
SELECT id, 'year' AS variable,
    b.year::VARCHAR AS base_value, e.year::VARCHAR AS edit_value, s.year::VARCHAR AS source_value
FROM triples
WHERE b.year IS DISTINCT FROM e.year AND b.year IS DISTINCT FROM s.year AND e.year IS DISTINCT FROM s.year
UNION ALL
SELECT id, 'age' AS variable,
    b.age::VARCHAR AS base_value, e.age::VARCHAR AS edit_value, s.age::VARCHAR AS source_value
FROM triples
WHERE b.age IS DISTINCT FROM e.age AND b.age IS DISTINCT FROM s.age AND e.age IS DISTINCT FROM s.age
