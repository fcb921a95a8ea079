-- needs: split_features
SELECT f.sale_date, f.product_id, f.split,
    (coalesce(CAST(f.qty_lag1 AS DOUBLE), 0) - s.m1) / CASE WHEN s.s1 = 0 THEN 1 ELSE s.s1 END AS z_qty_lag1,
    (coalesce(CAST(f.qty_lag7 AS DOUBLE), 0) - s.m2) / CASE WHEN s.s2 = 0 THEN 1 ELSE s.s2 END AS z_qty_lag7,
    (coalesce(f.rolling_mean_7, 0) - s.m3) / CASE WHEN s.s3 = 0 THEN 1 ELSE s.s3 END AS z_rolling_mean_7,
    (coalesce(f.rolling_std_7, 0) - s.m4) / CASE WHEN s.s4 = 0 THEN 1 ELSE s.s4 END AS z_rolling_std_7,
    (coalesce(f.avg_selling_price, 0) - s.m5) / CASE WHEN s.s5 = 0 THEN 1 ELSE s.s5 END AS z_avg_selling_price,
    (coalesce(f.discount_rate, 0) - s.m6) / CASE WHEN s.s6 = 0 THEN 1 ELSE s.s6 END AS z_discount_rate,
    (coalesce(f.price_change_pct, 0) - s.m7) / CASE WHEN s.s7 = 0 THEN 1 ELSE s.s7 END AS z_price_change_pct,
    (coalesce(f.product_avg_qty, 0) - s.m8) / CASE WHEN s.s8 = 0 THEN 1 ELSE s.s8 END AS z_product_avg_qty,
    (coalesce(CAST(f.product_age_days AS DOUBLE), 0) - s.m9) / CASE WHEN s.s9 = 0 THEN 1 ELSE s.s9 END AS z_product_age_days,
    CASE WHEN f.day_of_week IN (SELECT day_of_week FROM split_features WHERE split = 'train') THEN CAST(f.day_of_week AS BIGINT) END AS day_of_week_level,
    CASE WHEN f.month IN (SELECT month FROM split_features WHERE split = 'train') THEN CAST(f.month AS BIGINT) END AS month_level,
    CASE WHEN f.is_weekend IN (SELECT is_weekend FROM split_features WHERE split = 'train') THEN CAST(f.is_weekend AS BIGINT) END AS is_weekend_level,
    CASE WHEN f.product_id IN (SELECT product_id FROM split_features WHERE split = 'train') THEN CAST(f.product_id AS BIGINT) END AS product_id_level,
    CASE WHEN f.l1_category_id IN (SELECT l1_category_id FROM split_features WHERE split = 'train') THEN CAST(f.l1_category_id AS BIGINT) END AS l1_category_id_level,
    CASE WHEN f.l2_category_id IN (SELECT l2_category_id FROM split_features WHERE split = 'train') THEN CAST(f.l2_category_id AS BIGINT) END AS l2_category_id_level
FROM split_features f, (
    SELECT
        avg(coalesce(CAST(qty_lag1 AS DOUBLE), 0)) AS m1, stddev_pop(coalesce(CAST(qty_lag1 AS DOUBLE), 0)) AS s1,
        avg(coalesce(CAST(qty_lag7 AS DOUBLE), 0)) AS m2, stddev_pop(coalesce(CAST(qty_lag7 AS DOUBLE), 0)) AS s2,
        avg(coalesce(rolling_mean_7, 0)) AS m3, stddev_pop(coalesce(rolling_mean_7, 0)) AS s3,
        avg(coalesce(rolling_std_7, 0)) AS m4, stddev_pop(coalesce(rolling_std_7, 0)) AS s4,
        avg(coalesce(avg_selling_price, 0)) AS m5, stddev_pop(coalesce(avg_selling_price, 0)) AS s5,
        avg(coalesce(discount_rate, 0)) AS m6, stddev_pop(coalesce(discount_rate, 0)) AS s6,
        avg(coalesce(price_change_pct, 0)) AS m7, stddev_pop(coalesce(price_change_pct, 0)) AS s7,
        avg(coalesce(product_avg_qty, 0)) AS m8, stddev_pop(coalesce(product_avg_qty, 0)) AS s8,
        avg(coalesce(CAST(product_age_days AS DOUBLE), 0)) AS m9, stddev_pop(coalesce(CAST(product_age_days AS DOUBLE), 0)) AS s9
    FROM split_features WHERE split = 'train'
) s
