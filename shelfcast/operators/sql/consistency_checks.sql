-- Rows checked and rows violating each value rule.
SELECT 'quantity_non_negative' AS rule,
       count(*) FILTER (WHERE procured_quantity IS NOT NULL) AS checked,
       count(*) FILTER (WHERE procured_quantity < 0) AS violations
FROM order_lines
UNION ALL
SELECT 'price_non_negative',
       count(*) FILTER (WHERE unit_selling_price IS NOT NULL),
       count(*) FILTER (WHERE unit_selling_price < 0)
FROM order_lines
UNION ALL
SELECT 'discount_non_negative',
       count(*) FILTER (WHERE total_discount_amount IS NOT NULL),
       count(*) FILTER (WHERE total_discount_amount < 0)
FROM order_lines
UNION ALL
SELECT 'price_covers_discount',
       count(*) FILTER (WHERE unit_selling_price IS NOT NULL AND total_discount_amount IS NOT NULL),
       count(*) FILTER (WHERE unit_selling_price < total_discount_amount)
FROM order_lines
