, mix AS (
    SELECT CAST(month AS INTEGER) AS month, traffic_source, CAST(sessions AS BIGINT) AS sessions,
           CASE WHEN sum(sessions) OVER (PARTITION BY month) <> 0
                THEN 100.0 * sessions / sum(sessions) OVER (PARTITION BY month) END AS share_pct
    FROM (SELECT month(date) AS month, traffic_source, sum(sessions) AS sessions FROM traffic GROUP BY 1, 2)
)
SELECT * FROM mix
