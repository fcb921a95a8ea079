-- Count, range, mean and sample deviation of numeric order-line columns.
SELECT 'id' AS column_name, count(id) AS n, CAST(min(id) AS DOUBLE) AS min, CAST(max(id) AS DOUBLE) AS max, CAST(sum(id) AS DOUBLE) / nullif(count(id), 0) AS mean, stddev_samp(CAST(id AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'unnamed_0_1' AS column_name, count(unnamed_0_1) AS n, CAST(min(unnamed_0_1) AS DOUBLE) AS min, CAST(max(unnamed_0_1) AS DOUBLE) AS max, CAST(sum(unnamed_0_1) AS DOUBLE) / nullif(count(unnamed_0_1), 0) AS mean, stddev_samp(CAST(unnamed_0_1 AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'unnamed_0' AS column_name, count(unnamed_0) AS n, CAST(min(unnamed_0) AS DOUBLE) AS min, CAST(max(unnamed_0) AS DOUBLE) AS max, CAST(sum(unnamed_0) AS DOUBLE) / nullif(count(unnamed_0), 0) AS mean, stddev_samp(CAST(unnamed_0 AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'order_id' AS column_name, count(order_id) AS n, CAST(min(order_id) AS DOUBLE) AS min, CAST(max(order_id) AS DOUBLE) AS max, CAST(sum(order_id) AS DOUBLE) / nullif(count(order_id), 0) AS mean, stddev_samp(CAST(order_id AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'cart_id' AS column_name, count(cart_id) AS n, CAST(min(cart_id) AS DOUBLE) AS min, CAST(max(cart_id) AS DOUBLE) AS max, CAST(sum(cart_id) AS DOUBLE) / nullif(count(cart_id), 0) AS mean, stddev_samp(CAST(cart_id AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'dim_customer_key' AS column_name, count(dim_customer_key) AS n, CAST(min(dim_customer_key) AS DOUBLE) AS min, CAST(max(dim_customer_key) AS DOUBLE) AS max, CAST(sum(dim_customer_key) AS DOUBLE) / nullif(count(dim_customer_key), 0) AS mean, stddev_samp(CAST(dim_customer_key AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'procured_quantity' AS column_name, count(procured_quantity) AS n, CAST(min(procured_quantity) AS DOUBLE) AS min, CAST(max(procured_quantity) AS DOUBLE) AS max, CAST(sum(procured_quantity) AS DOUBLE) / nullif(count(procured_quantity), 0) AS mean, stddev_samp(CAST(procured_quantity AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'unit_selling_price' AS column_name, count(unit_selling_price) AS n, CAST(min(unit_selling_price) AS DOUBLE) AS min, CAST(max(unit_selling_price) AS DOUBLE) AS max, CAST(sum(unit_selling_price) AS DOUBLE) / nullif(count(unit_selling_price), 0) AS mean, stddev_samp(CAST(unit_selling_price AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'total_discount_amount' AS column_name, count(total_discount_amount) AS n, CAST(min(total_discount_amount) AS DOUBLE) AS min, CAST(max(total_discount_amount) AS DOUBLE) AS max, CAST(sum(total_discount_amount) AS DOUBLE) / nullif(count(total_discount_amount), 0) AS mean, stddev_samp(CAST(total_discount_amount AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, count(product_id) AS n, CAST(min(product_id) AS DOUBLE) AS min, CAST(max(product_id) AS DOUBLE) AS max, CAST(sum(product_id) AS DOUBLE) / nullif(count(product_id), 0) AS mean, stddev_samp(CAST(product_id AS DOUBLE)) AS std FROM order_lines
UNION ALL
SELECT 'total_weighted_landing_price' AS column_name, count(total_weighted_landing_price) AS n, CAST(min(total_weighted_landing_price) AS DOUBLE) AS min, CAST(max(total_weighted_landing_price) AS DOUBLE) AS max, CAST(sum(total_weighted_landing_price) AS DOUBLE) / nullif(count(total_weighted_landing_price), 0) AS mean, stddev_samp(CAST(total_weighted_landing_price AS DOUBLE)) AS std FROM order_lines
