-- Distinct lines whose product is not in the master.
SELECT DISTINCT id, product_id, date_, procured_quantity AS quantity
FROM order_lines o
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id)
