-- Each distinct old value of a student against each distinct new one, weighted by their rows.
WITH cells AS (
    SELECT
        id, _change_type = 'update_postimage' AS is_new,
        unnest([
            {variable: 'grade', value: grade::DOUBLE},
            {variable: 'year', value: year::DOUBLE},
            {variable: 'age', value: age::DOUBLE}
        ], recursive := true)
    FROM student_feed
    WHERE _change_type <> 'delete'
),
counted AS (
    SELECT *, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT variable, coalesce(sum(o.copies * n.copies), 0)::DECIMAL(38, 0) AS changed_pairs
FROM (SELECT * FROM counted WHERE id IS NOT NULL AND value IS NOT NULL) o
LEFT JOIN (SELECT id, variable AS name, value, copies FROM counted WHERE is_new) n
    ON n.id = o.id AND name = variable AND NOT o.is_new AND o.value <> n.value
GROUP BY variable
