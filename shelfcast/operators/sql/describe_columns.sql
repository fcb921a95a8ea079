-- Summary of every product-master column.
SELECT 'product_id' AS column_name, count(product_id) AS count, avg(CAST(product_id AS DOUBLE)) AS mean, stddev_samp(CAST(product_id AS DOUBLE)) AS std,
    CAST(min(product_id) AS DOUBLE) AS min, quantile_cont(CAST(product_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_id AS DOUBLE), 0.5) AS p50,
    quantile_cont(CAST(product_id AS DOUBLE), 0.75) AS p75, CAST(max(product_id) AS DOUBLE) AS max,
    CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM product_catalog
UNION ALL
SELECT 'product_name', (SELECT count(product_name) FROM product_catalog), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT product_name) FROM product_catalog),
    (SELECT product_name FROM product_catalog WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1),
    (SELECT count(*) FROM product_catalog WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1)
UNION ALL
SELECT 'unit', (SELECT count(unit) FROM product_catalog), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT unit) FROM product_catalog),
    (SELECT unit FROM product_catalog WHERE unit IS NOT NULL GROUP BY unit ORDER BY count(*) DESC, unit LIMIT 1),
    (SELECT count(*) FROM product_catalog WHERE unit IS NOT NULL GROUP BY unit ORDER BY count(*) DESC, unit LIMIT 1)
UNION ALL
SELECT 'product_type', (SELECT count(product_type) FROM product_catalog), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT product_type) FROM product_catalog),
    (SELECT product_type FROM product_catalog WHERE product_type IS NOT NULL GROUP BY product_type ORDER BY count(*) DESC, product_type LIMIT 1),
    (SELECT count(*) FROM product_catalog WHERE product_type IS NOT NULL GROUP BY product_type ORDER BY count(*) DESC, product_type LIMIT 1)
UNION ALL
SELECT 'brand_name', (SELECT count(brand_name) FROM product_catalog), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT brand_name) FROM product_catalog),
    (SELECT brand_name FROM product_catalog WHERE brand_name IS NOT NULL GROUP BY brand_name ORDER BY count(*) DESC, brand_name LIMIT 1),
    (SELECT count(*) FROM product_catalog WHERE brand_name IS NOT NULL GROUP BY brand_name ORDER BY count(*) DESC, brand_name LIMIT 1)
UNION ALL
SELECT 'manufacturer_name', (SELECT count(manufacturer_name) FROM product_catalog), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT manufacturer_name) FROM product_catalog),
    (SELECT manufacturer_name FROM product_catalog WHERE manufacturer_name IS NOT NULL GROUP BY manufacturer_name ORDER BY count(*) DESC, manufacturer_name LIMIT 1),
    (SELECT count(*) FROM product_catalog WHERE manufacturer_name IS NOT NULL GROUP BY manufacturer_name ORDER BY count(*) DESC, manufacturer_name LIMIT 1)
UNION ALL
SELECT 'l0_category', (SELECT count(l0_category) FROM product_catalog), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT l0_category) FROM product_catalog),
    (SELECT l0_category FROM product_catalog WHERE l0_category IS NOT NULL GROUP BY l0_category ORDER BY count(*) DESC, l0_category LIMIT 1),
    (SELECT count(*) FROM product_catalog WHERE l0_category IS NOT NULL GROUP BY l0_category ORDER BY count(*) DESC, l0_category LIMIT 1)
UNION ALL
SELECT 'l1_category', (SELECT count(l1_category) FROM product_catalog), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT l1_category) FROM product_catalog),
    (SELECT l1_category FROM product_catalog WHERE l1_category IS NOT NULL GROUP BY l1_category ORDER BY count(*) DESC, l1_category LIMIT 1),
    (SELECT count(*) FROM product_catalog WHERE l1_category IS NOT NULL GROUP BY l1_category ORDER BY count(*) DESC, l1_category LIMIT 1)
UNION ALL
SELECT 'l2_category', (SELECT count(l2_category) FROM product_catalog), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT l2_category) FROM product_catalog),
    (SELECT l2_category FROM product_catalog WHERE l2_category IS NOT NULL GROUP BY l2_category ORDER BY count(*) DESC, l2_category LIMIT 1),
    (SELECT count(*) FROM product_catalog WHERE l2_category IS NOT NULL GROUP BY l2_category ORDER BY count(*) DESC, l2_category LIMIT 1)
UNION ALL
SELECT 'l0_category_id' AS column_name, count(l0_category_id) AS count, avg(CAST(l0_category_id AS DOUBLE)) AS mean, stddev_samp(CAST(l0_category_id AS DOUBLE)) AS std,
    CAST(min(l0_category_id) AS DOUBLE) AS min, quantile_cont(CAST(l0_category_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(l0_category_id AS DOUBLE), 0.5) AS p50,
    quantile_cont(CAST(l0_category_id AS DOUBLE), 0.75) AS p75, CAST(max(l0_category_id) AS DOUBLE) AS max,
    CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM product_catalog
UNION ALL
SELECT 'l1_category_id' AS column_name, count(l1_category_id) AS count, avg(CAST(l1_category_id AS DOUBLE)) AS mean, stddev_samp(CAST(l1_category_id AS DOUBLE)) AS std,
    CAST(min(l1_category_id) AS DOUBLE) AS min, quantile_cont(CAST(l1_category_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(l1_category_id AS DOUBLE), 0.5) AS p50,
    quantile_cont(CAST(l1_category_id AS DOUBLE), 0.75) AS p75, CAST(max(l1_category_id) AS DOUBLE) AS max,
    CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM product_catalog
UNION ALL
SELECT 'l2_category_id' AS column_name, count(l2_category_id) AS count, avg(CAST(l2_category_id AS DOUBLE)) AS mean, stddev_samp(CAST(l2_category_id AS DOUBLE)) AS std,
    CAST(min(l2_category_id) AS DOUBLE) AS min, quantile_cont(CAST(l2_category_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(l2_category_id AS DOUBLE), 0.5) AS p50,
    quantile_cont(CAST(l2_category_id AS DOUBLE), 0.75) AS p75, CAST(max(l2_category_id) AS DOUBLE) AS max,
    CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM product_catalog
UNION ALL
SELECT 'unnamed_0' AS column_name, count(unnamed_0) AS count, avg(CAST(unnamed_0 AS DOUBLE)) AS mean, stddev_samp(CAST(unnamed_0 AS DOUBLE)) AS std,
    CAST(min(unnamed_0) AS DOUBLE) AS min, quantile_cont(CAST(unnamed_0 AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(unnamed_0 AS DOUBLE), 0.5) AS p50,
    quantile_cont(CAST(unnamed_0 AS DOUBLE), 0.75) AS p75, CAST(max(unnamed_0) AS DOUBLE) AS max,
    CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM product_catalog
