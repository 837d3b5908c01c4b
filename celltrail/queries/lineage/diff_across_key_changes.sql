-- Each lineage's first old image against its last new one.
WITH RECURSIVE one_sided AS (
    SELECT DISTINCT *
    FROM student_feed
    WHERE id IS NOT NULL AND _change_type IN ('update_preimage', 'update_postimage')
    QUALIFY count(DISTINCT _change_type) OVER (PARTITION BY id, _commit_version) = 1
),
links AS (
    SELECT o.id AS id, n.id AS other
    FROM one_sided o
    JOIN one_sided n ON o._commit_version = n._commit_version AND o._change_type <> n._change_type
     AND o.name IS NOT DISTINCT FROM n.name
     AND o.grade IS NOT DISTINCT FROM n.grade
     AND o.year IS NOT DISTINCT FROM n.year
     AND o.age IS NOT DISTINCT FROM n.age
),
reachable AS (
    SELECT id, other FROM links
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
),
lineages AS (
    SELECT id, min(other) AS lineage_id FROM reachable GROUP BY id
),
old_images AS (
    SELECT *
    FROM student_feed
    JOIN lineages USING (id)
    WHERE _change_type IN ('insert', 'update_preimage')
    QUALIFY row_number() OVER (
        PARTITION BY lineage_id
        ORDER BY _commit_version, id, grade NULLS FIRST, year NULLS FIRST, age NULLS FIRST
    ) = 1
),
new_images AS (
    SELECT *
    FROM student_feed
    JOIN lineages USING (id)
    WHERE _change_type = 'update_postimage'
    QUALIFY row_number() OVER (
        PARTITION BY lineage_id
        ORDER BY _commit_version DESC, id DESC, grade DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
images AS (
    SELECT *, false AS is_new FROM old_images
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM new_images
),
cells AS (
    UNPIVOT (
        SELECT
            lineage_id,
            is_new,
            COLUMNS(['grade', 'year', 'age'])::VARCHAR
        FROM images
    ) ON grade, year, age INTO NAME variable VALUE text
),
differences AS (
    SELECT
        lineage_id,
        variable,
        format('{} -> {}', o.text, n.text) AS value
    FROM cells o
    JOIN cells n USING (lineage_id, variable)
    WHERE n.is_new AND NOT o.is_new AND o.text <> n.text
),
wide AS (
    SELECT * FROM differences PIVOT (first(value) FOR variable IN ('grade', 'year', 'age'))
)
SELECT o.id AS first_id, n.id AS last_id,
    coalesce(w.grade, '') AS grade, coalesce(w.year, '') AS year, coalesce(w.age, '') AS age
FROM old_images o
JOIN new_images n USING (lineage_id)
LEFT JOIN wide w USING (lineage_id)
