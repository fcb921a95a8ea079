-- Column types as read and non-missing counts of the order lines.
SELECT 1 AS position, 'id' AS column_name, 'bigint' AS data_type, count(id) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 2 AS position, 'unnamed_0_1' AS column_name, 'bigint' AS data_type, count(unnamed_0_1) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 3 AS position, 'unnamed_0' AS column_name, 'bigint' AS data_type, count(unnamed_0) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 4 AS position, 'date_' AS column_name, 'date' AS data_type, count(date_) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 5 AS position, 'city_name' AS column_name, 'string' AS data_type, count(city_name) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 6 AS position, 'order_id' AS column_name, 'bigint' AS data_type, count(order_id) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 7 AS position, 'cart_id' AS column_name, 'bigint' AS data_type, count(cart_id) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 8 AS position, 'dim_customer_key' AS column_name, 'bigint' AS data_type, count(dim_customer_key) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 9 AS position, 'procured_quantity' AS column_name, 'int' AS data_type, count(procured_quantity) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 10 AS position, 'unit_selling_price' AS column_name, 'decimal(14,2)' AS data_type, count(unit_selling_price) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 11 AS position, 'total_discount_amount' AS column_name, 'decimal(14,2)' AS data_type, count(total_discount_amount) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 12 AS position, 'product_id' AS column_name, 'bigint' AS data_type, count(product_id) AS non_null_count, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 13 AS position, 'total_weighted_landing_price' AS column_name, 'decimal(18,6)' AS data_type, count(total_weighted_landing_price) AS non_null_count, count(*) AS row_count FROM order_lines
