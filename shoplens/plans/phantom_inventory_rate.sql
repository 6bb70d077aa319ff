, t AS (
    SELECT count(*) AS snapshot_count,
           count(*) FILTER (WHERE overstock_flag = 1 AND stockout_days > 0) AS phantom_count
    FROM inv
)
SELECT snapshot_count, phantom_count, snapshot_count - phantom_count AS normal_count,
       CASE WHEN snapshot_count > 0 THEN phantom_count / snapshot_count END AS phantom_share
FROM t
