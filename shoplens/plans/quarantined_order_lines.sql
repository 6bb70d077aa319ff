, t AS (
    SELECT o.*, (NOT coalesce(regexp_matches(quantity, '^\s*[0-9]+(\.[0-9]*)?\s*$'), false))::INT
              + (NOT coalesce(regexp_matches(unit_price, '^\s*[0-9]+(\.[0-9]*)?\s*$'), false))::INT
              + (NOT coalesce(regexp_matches(discount_amount, '^\s*[0-9]+(\.[0-9]*)?\s*$'), false))::INT AS bad_fields
    FROM order_lines o
)
SELECT order_id, product_id, quantity, unit_price, discount_amount, promo_id, promo_id_2,
       CAST(bad_fields AS INTEGER) AS bad_fields
FROM t WHERE bad_fields > 0
