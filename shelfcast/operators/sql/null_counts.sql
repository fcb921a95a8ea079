-- Missing values per order-line column.
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'unnamed_0_1' AS column_name, count(*) FILTER (WHERE unnamed_0_1 IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'unnamed_0' AS column_name, count(*) FILTER (WHERE unnamed_0 IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'date_' AS column_name, count(*) FILTER (WHERE date_ IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'city_name' AS column_name, count(*) FILTER (WHERE city_name IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'cart_id' AS column_name, count(*) FILTER (WHERE cart_id IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'dim_customer_key' AS column_name, count(*) FILTER (WHERE dim_customer_key IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'procured_quantity' AS column_name, count(*) FILTER (WHERE procured_quantity IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'unit_selling_price' AS column_name, count(*) FILTER (WHERE unit_selling_price IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'total_discount_amount' AS column_name, count(*) FILTER (WHERE total_discount_amount IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM order_lines
UNION ALL
SELECT 'total_weighted_landing_price' AS column_name, count(*) FILTER (WHERE total_weighted_landing_price IS NULL) AS null_count FROM order_lines
