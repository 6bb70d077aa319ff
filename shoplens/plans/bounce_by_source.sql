, t AS (
    SELECT traffic_source, avg(bounce_rate) AS avg_bounce_rate, count(bounce_rate) AS day_count
    FROM traffic GROUP BY traffic_source
)
SELECT *, CAST(row_number() OVER (ORDER BY avg_bounce_rate ASC NULLS LAST, traffic_source) AS INTEGER) AS rank
FROM t
