SELECT s.store_id, CAST(d.date AS DATE) AS date,
       CAST(date_diff('day', DATE '2023-01-01', CAST(d.date AS DATE)) + 1 AS INTEGER) AS horizon_day
FROM (SELECT DISTINCT store_id FROM store_daily) s,
     range(DATE '2023-01-01', DATE '2024-07-02', INTERVAL 1 DAY) d(date)
