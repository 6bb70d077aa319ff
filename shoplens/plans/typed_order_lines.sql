SELECT *, CAST((quantity IS NULL)::INT + (unit_price IS NULL)::INT + (discount_amount IS NULL)::INT AS INTEGER) AS bad_fields
FROM typed_lines
