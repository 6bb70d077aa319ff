, t AS (
    SELECT count(*) AS phantom_count, avg(units_received) AS avg_units_received,
           avg(units_sold) AS avg_units_sold, avg(stock_on_hand) AS avg_stock_on_hand
    FROM inv WHERE overstock_flag = 1 AND stockout_days > 0
)
SELECT *, avg_stock_on_hand - avg_units_received + avg_units_sold AS implied_opening_stock FROM t
