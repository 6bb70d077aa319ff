, days AS (
    SELECT CAST(d.date AS DATE) AS date
    FROM range((SELECT min(date) FROM store_daily), DATE '2024-07-02', INTERVAL 1 DAY) d(date)
), p AS (
    SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS weekday
    FROM days
)
SELECT date, year, month, day, weekday, CAST(least(day - 1, 32 - day) AS INTEGER) AS d1,
       CAST(abs(day - 15) AS INTEGER) AS d15, least(day - 1, 32 - day) * (weekday + 1) / 7.0 AS payday_dow,
       sin(2 * pi() * month / 12) AS m_s, cos(2 * pi() * month / 12) AS m_c,
       sin(2 * pi() * weekday / 7) AS dw_s, cos(2 * pi() * weekday / 7) AS dw_c,
       sin(2 * pi() * day / 31) AS dm_s, cos(2 * pi() * day / 31) AS dm_c
FROM p
