, m AS (
    SELECT product_id, p.category, order_year, order_month, sum(quantity) AS units,
           (sum(unit_price * quantity) - sum(discount_amount)) / nullif(sum(quantity), 0) AS price
    FROM dlines l JOIN products p USING (product_id)
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_amount IS NOT NULL AND unit_price >= p.price / 10
    GROUP BY ALL
),
kept AS (SELECT *, ln(units / sum(units) OVER (PARTITION BY category, order_year, order_month)) AS y, ln(price) AS x
         FROM m WHERE units > 0 AND price > 0),
centred AS (
    SELECT category, x - avg(x) OVER (PARTITION BY product_id) AS x, y - avg(y) OVER (PARTITION BY product_id) AS y FROM kept
),
fitted AS (
    SELECT category, count(*) AS product_months, sum(x * y) / nullif(sum(x * x), 0) AS elasticity,
           sum(x * y) ^ 2 / nullif(sum(x * x) * sum(y * y), 0) AS r2
    FROM centred GROUP BY category
)
SELECT category, CAST(s.scenario_no AS INTEGER) AS scenario_no, product_months, elasticity, r2, CAST(s.markdown AS DOUBLE) AS markdown,
       CAST(s.speed AS DOUBLE) AS assumed_speed, (1 - CAST(s.markdown AS DOUBLE)) ^ elasticity AS measured_speed
FROM fitted, (VALUES (2, 0.4, 3.0), (3, 0.5, 4.0), (4, 0.6, 5.0)) s(scenario_no, markdown, speed)
