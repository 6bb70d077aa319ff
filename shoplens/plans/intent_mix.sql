, g AS (
    SELECT month(date) AS month,
           CASE WHEN traffic_source IN ('organic_search', 'direct', 'email_campaign') THEN 'high'
                WHEN traffic_source IN ('paid_search', 'social_media', 'referral') THEN 'low' END AS grp,
           sessions
    FROM traffic
), t AS (
    SELECT month, CAST(coalesce(sum(sessions) FILTER (WHERE grp = 'high'), 0) AS BIGINT) AS high_sessions,
           CAST(coalesce(sum(sessions) FILTER (WHERE grp = 'low'), 0) AS BIGINT) AS low_sessions
    FROM g WHERE grp IS NOT NULL GROUP BY month
)
SELECT CAST(month AS INTEGER) AS month, high_sessions, low_sessions,
       CASE WHEN high_sessions + low_sessions <> 0 THEN 100.0 * high_sessions / (high_sessions + low_sessions) END AS high_share_pct,
       100.0 - CASE WHEN high_sessions + low_sessions <> 0 THEN 100.0 * high_sessions / (high_sessions + low_sessions) END AS low_share_pct
FROM t
