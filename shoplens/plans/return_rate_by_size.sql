, sizes AS (SELECT * FROM (VALUES (0, 'S'), (1, 'M'), (2, 'L'), (3, 'XL')) s(pos, size)),
lc AS (SELECT p.size, count(*) AS n FROM order_lines l JOIN products p ON p.product_id = l.product_id GROUP BY p.size),
rc AS (SELECT p.size, count(*) AS n FROM order_returns r JOIN products p ON p.product_id = r.product_id GROUP BY p.size),
t AS (
    SELECT s.pos, s.size, coalesce(lc.n, 0) AS line_count, coalesce(rc.n, 0) AS return_count,
           CASE WHEN coalesce(rc.n, 0) > 0 AND coalesce(lc.n, 0) > 0 THEN rc.n / lc.n END AS return_rate
    FROM sizes s LEFT JOIN lc ON lc.size = s.size LEFT JOIN rc ON rc.size = s.size
)
SELECT size, line_count, return_count, return_rate,
       CAST(row_number() OVER (ORDER BY return_rate DESC NULLS LAST, pos) AS INTEGER) AS rank
FROM t ORDER BY pos
