, po AS (
    SELECT order_id, bool_or(promo_id IS NOT NULL) AS has_promo, sum(unit_price * quantity - discount_amount) AS spend
    FROM typed_lines GROUP BY order_id
),
o AS (
    SELECT o.customer_id, o.order_date, has_promo, coalesce(spend, 0) AS spend,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date, o.order_id) AS nth
    FROM cur_orders o LEFT JOIN po USING (order_id) WHERE order_status = 'delivered'
),
firsts AS (
    SELECT customer_id, date_trunc('month', order_date) AS cohort_month,
           CASE WHEN has_promo THEN 'promo_acquired' ELSE 'organic' END AS acquisition
    FROM o WHERE nth = 1 AND has_promo IS NOT NULL
),
sizes AS (SELECT cohort_month, acquisition, count(*) AS cohort_size FROM firsts GROUP BY ALL),
months AS (
    SELECT cohort_month, acquisition, date_diff('month', cohort_month, order_date) AS months_since,
           count(DISTINCT customer_id) AS active_customers, sum(spend) AS spend
    FROM o JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT CAST(m.cohort_month AS DATE) AS cohort_month, m.acquisition, CAST(m.months_since AS INTEGER) AS months_since, cohort_size,
       active_customers, 100.0 * active_customers / cohort_size AS retention_pct, m.spend,
       (SELECT sum(b.spend) FROM months b WHERE b.cohort_month = m.cohort_month AND b.acquisition = m.acquisition
        AND b.months_since <= m.months_since) / cohort_size AS spend_to_date
FROM months m JOIN sizes USING (cohort_month, acquisition)
