-- The signed sums of the distinct feed rows.
WITH signed AS (
    SELECT *, CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END AS sign
    FROM (SELECT DISTINCT * FROM enrollment_feed)
)
SELECT course_code, status, sum(sign)::BIGINT AS row_count, sum(sign * coalesce(fee, 0))::DECIMAL(20, 2) AS fee_total
FROM signed
GROUP BY ALL
HAVING row_count <> 0 OR fee_total <> 0
