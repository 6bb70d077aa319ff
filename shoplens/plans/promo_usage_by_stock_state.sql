, m AS (
    SELECT CASE WHEN s.overstock_flag = 0 THEN 1
                WHEN s.overstock_flag = 1 AND NOT coalesce(l.unit_price < l.cogs, false) THEN 2
                WHEN s.overstock_flag = 1 AND coalesce(l.unit_price < l.cogs, false) THEN 3 END AS state_no,
           coalesce(l.discount_amount > 0, false) AS discounted
    FROM dlines l
    JOIN inv s ON s.product_id = l.product_id AND s.year = l.order_year AND s.month = l.order_month
), states AS (SELECT * FROM (VALUES (1, 'healthy'), (2, 'overstock'), (3, 'liquidation')) v(state_no, stock_state)),
t AS (
    SELECT st.state_no, st.stock_state, count(m.state_no) AS line_count,
           count(m.state_no) FILTER (WHERE m.discounted) AS discounted_lines
    FROM states st LEFT JOIN m ON m.state_no = st.state_no
    GROUP BY st.state_no, st.stock_state
)
SELECT CAST(state_no AS INTEGER) AS state_no, stock_state, line_count, discounted_lines,
       CASE WHEN line_count > 0 THEN 100.0 * discounted_lines / line_count END AS promo_usage_pct
FROM t ORDER BY state_no
