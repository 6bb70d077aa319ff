, t AS (
    SELECT installments, count(payment_value) AS payment_count, avg(payment_value) AS avg_payment_value
    FROM order_payments GROUP BY installments
)
SELECT *, CAST(row_number() OVER (ORDER BY avg_payment_value DESC NULLS LAST, installments) AS INTEGER) AS rank
FROM t
