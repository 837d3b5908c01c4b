-- The differences more than three standard deviations from their mean.
WITH images AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM student_feed)
    QUALIFY count(*) OVER (PARTITION BY id, _commit_version, _change_type) = 1
),
updates AS (
    SELECT id, _commit_version AS version, n._commit_timestamp AS commit_time, o, n
    FROM images o
    JOIN images n USING (id, _commit_version)
    WHERE o._change_type = 'update_preimage' AND n._change_type = 'update_postimage'
),
cells AS (
    SELECT
        id, version, commit_time,
        unnest([
            {variable: 'grade', old: o.grade::DOUBLE, new: n.grade::DOUBLE},
            {variable: 'year', old: o.year::DOUBLE, new: n.year::DOUBLE},
            {variable: 'age', old: o.age::DOUBLE, new: n.age::DOUBLE}
        ], recursive := true)
    FROM updates
),
differences AS (
    SELECT id, version, variable, new - old AS difference
    FROM cells
    WHERE old <> new AND isfinite(old) AND isfinite(new)
)
SELECT *, (difference - avg(difference) OVER w) / stddev_pop(difference) OVER w AS z_score
FROM differences
WINDOW w AS (PARTITION BY variable)
QUALIFY min(difference) OVER w < max(difference) OVER w AND abs(z_score) > 3
