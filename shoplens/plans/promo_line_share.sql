, t AS (SELECT count(*) AS total_lines, count(promo_id) AS promo_lines FROM order_lines)
SELECT total_lines, promo_lines,
       CASE WHEN total_lines > 0 THEN 100.0 * promo_lines / total_lines END AS promo_line_pct
FROM t
