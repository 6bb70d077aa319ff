, st AS (SELECT month, avg(stockout_days) AS avg_stockout_days FROM inv GROUP BY month),
d AS (SELECT date, sum(revenue) AS rev FROM store_series GROUP BY date),
rv AS (SELECT month(date) AS month, avg(rev) AS avg_daily_revenue FROM d GROUP BY month(date)),
t AS (SELECT st.month, avg_stockout_days, avg_daily_revenue FROM st LEFT JOIN rv USING (month))
SELECT CAST(month AS INTEGER) AS month, avg_stockout_days, avg_daily_revenue,
       coalesce(avg_stockout_days > avg(avg_stockout_days) OVER (), false) AS alarm
FROM t
