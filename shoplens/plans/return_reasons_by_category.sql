, r AS (
    SELECT lower(regexp_replace(return_reason, '^\s+|\s+$', '', 'g')) AS return_reason
    FROM order_returns
    WHERE product_id IN (SELECT product_id FROM products WHERE category = 'Streetwear')
), t AS (
    SELECT return_reason, count(*) AS return_count FROM r
    WHERE return_reason IS NOT NULL AND return_reason <> '' GROUP BY return_reason
)
SELECT *, CAST(row_number() OVER (ORDER BY return_count DESC, return_reason) AS INTEGER) AS rank FROM t
