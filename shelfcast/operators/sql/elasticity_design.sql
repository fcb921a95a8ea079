-- needs: ml_features
SELECT b.sale_date, b.product_id, b.l1_category_id,
    ln(1 + b.total_quantity) AS target,
    ln(1 + b.avg_selling_price) AS log_price,
    coalesce(b.discount_rate, 0) AS discount_rate,
    b.has_discount,
    CAST(coalesce(b.qty_lag1, 0) AS DOUBLE) AS qty_lag1,
    coalesce(b.rolling_mean_7, 0) AS rolling_mean_7,
    CASE WHEN l.has_dow_0 = 1 AND l.min_dow <> 0 THEN CAST(b.day_of_week = 0 AS INTEGER) END AS dow_0,
    CASE WHEN l.has_dow_1 = 1 AND l.min_dow <> 1 THEN CAST(b.day_of_week = 1 AS INTEGER) END AS dow_1,
    CASE WHEN l.has_dow_2 = 1 AND l.min_dow <> 2 THEN CAST(b.day_of_week = 2 AS INTEGER) END AS dow_2,
    CASE WHEN l.has_dow_3 = 1 AND l.min_dow <> 3 THEN CAST(b.day_of_week = 3 AS INTEGER) END AS dow_3,
    CASE WHEN l.has_dow_4 = 1 AND l.min_dow <> 4 THEN CAST(b.day_of_week = 4 AS INTEGER) END AS dow_4,
    CASE WHEN l.has_dow_5 = 1 AND l.min_dow <> 5 THEN CAST(b.day_of_week = 5 AS INTEGER) END AS dow_5,
    CASE WHEN l.has_dow_6 = 1 AND l.min_dow <> 6 THEN CAST(b.day_of_week = 6 AS INTEGER) END AS dow_6,
    CASE WHEN l.has_month_1 = 1 AND l.min_month <> 1 THEN CAST(b.month = 1 AS INTEGER) END AS month_1,
    CASE WHEN l.has_month_2 = 1 AND l.min_month <> 2 THEN CAST(b.month = 2 AS INTEGER) END AS month_2,
    CASE WHEN l.has_month_3 = 1 AND l.min_month <> 3 THEN CAST(b.month = 3 AS INTEGER) END AS month_3,
    CASE WHEN l.has_month_4 = 1 AND l.min_month <> 4 THEN CAST(b.month = 4 AS INTEGER) END AS month_4,
    CASE WHEN l.has_month_5 = 1 AND l.min_month <> 5 THEN CAST(b.month = 5 AS INTEGER) END AS month_5,
    CASE WHEN l.has_month_6 = 1 AND l.min_month <> 6 THEN CAST(b.month = 6 AS INTEGER) END AS month_6,
    CASE WHEN l.has_month_7 = 1 AND l.min_month <> 7 THEN CAST(b.month = 7 AS INTEGER) END AS month_7,
    CASE WHEN l.has_month_8 = 1 AND l.min_month <> 8 THEN CAST(b.month = 8 AS INTEGER) END AS month_8,
    CASE WHEN l.has_month_9 = 1 AND l.min_month <> 9 THEN CAST(b.month = 9 AS INTEGER) END AS month_9,
    CASE WHEN l.has_month_10 = 1 AND l.min_month <> 10 THEN CAST(b.month = 10 AS INTEGER) END AS month_10,
    CASE WHEN l.has_month_11 = 1 AND l.min_month <> 11 THEN CAST(b.month = 11 AS INTEGER) END AS month_11,
    CASE WHEN l.has_month_12 = 1 AND l.min_month <> 12 THEN CAST(b.month = 12 AS INTEGER) END AS month_12
FROM ml_features b
JOIN (
    SELECT l1_category_id, min(day_of_week) AS min_dow, min(month) AS min_month,
        max(CAST(day_of_week = 0 AS INTEGER)) AS has_dow_0,
        max(CAST(day_of_week = 1 AS INTEGER)) AS has_dow_1,
        max(CAST(day_of_week = 2 AS INTEGER)) AS has_dow_2,
        max(CAST(day_of_week = 3 AS INTEGER)) AS has_dow_3,
        max(CAST(day_of_week = 4 AS INTEGER)) AS has_dow_4,
        max(CAST(day_of_week = 5 AS INTEGER)) AS has_dow_5,
        max(CAST(day_of_week = 6 AS INTEGER)) AS has_dow_6,
        max(CAST(month = 1 AS INTEGER)) AS has_month_1,
        max(CAST(month = 2 AS INTEGER)) AS has_month_2,
        max(CAST(month = 3 AS INTEGER)) AS has_month_3,
        max(CAST(month = 4 AS INTEGER)) AS has_month_4,
        max(CAST(month = 5 AS INTEGER)) AS has_month_5,
        max(CAST(month = 6 AS INTEGER)) AS has_month_6,
        max(CAST(month = 7 AS INTEGER)) AS has_month_7,
        max(CAST(month = 8 AS INTEGER)) AS has_month_8,
        max(CAST(month = 9 AS INTEGER)) AS has_month_9,
        max(CAST(month = 10 AS INTEGER)) AS has_month_10,
        max(CAST(month = 11 AS INTEGER)) AS has_month_11,
        max(CAST(month = 12 AS INTEGER)) AS has_month_12
    FROM ml_features WHERE l1_category_id IS NOT NULL GROUP BY l1_category_id
) l USING (l1_category_id)
