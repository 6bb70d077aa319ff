, m AS (
    SELECT z.region, l.unit_price * l.quantity AS amount
    FROM typed_lines l
    JOIN cur_orders o ON o.order_id = l.order_id
    JOIN zip_regions z ON z.zip = regexp_replace(o.zip, '^\s+|\s+$', '', 'g')
), t AS (
    SELECT region, coalesce(sum(amount), 0) AS revenue, count(*) AS line_count FROM m GROUP BY region
)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, region) AS INTEGER) AS rank FROM t
