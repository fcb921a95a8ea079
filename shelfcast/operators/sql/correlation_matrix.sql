-- needs: ml_features
SELECT 'A' AS set, 'total_quantity' AS column_a, 'qty_lag1' AS column_b, regr_count(CAST(qty_lag1 AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag1 AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag1 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(qty_lag1 AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag1 AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag1 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(qty_lag1 AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'A' AS set, 'total_quantity' AS column_a, 'qty_lag7' AS column_b, regr_count(CAST(qty_lag7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(qty_lag7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(qty_lag7 AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'A' AS set, 'total_quantity' AS column_a, 'qty_lag14' AS column_b, regr_count(CAST(qty_lag14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(qty_lag14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(qty_lag14 AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'A' AS set, 'total_quantity' AS column_a, 'qty_lag28' AS column_b, regr_count(CAST(qty_lag28 AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag28 AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag28 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(qty_lag28 AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag28 AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag28 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(qty_lag28 AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'A' AS set, 'qty_lag1' AS column_a, 'qty_lag7' AS column_b, regr_count(CAST(qty_lag7 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag7 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag7 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) * regr_syy(CAST(qty_lag7 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag7 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag7 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) * regr_syy(CAST(qty_lag7 AS DOUBLE), CAST(qty_lag1 AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'A' AS set, 'qty_lag1' AS column_a, 'qty_lag14' AS column_b, regr_count(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) * regr_syy(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) * regr_syy(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag1 AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'A' AS set, 'qty_lag1' AS column_a, 'qty_lag28' AS column_b, regr_count(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) * regr_syy(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag1 AS DOUBLE)) * regr_syy(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag1 AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'A' AS set, 'qty_lag7' AS column_a, 'qty_lag14' AS column_b, regr_count(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) * regr_syy(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) * regr_syy(CAST(qty_lag14 AS DOUBLE), CAST(qty_lag7 AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'A' AS set, 'qty_lag7' AS column_a, 'qty_lag28' AS column_b, regr_count(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) * regr_syy(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag7 AS DOUBLE)) * regr_syy(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag7 AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'A' AS set, 'qty_lag14' AS column_a, 'qty_lag28' AS column_b, regr_count(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag14 AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag14 AS DOUBLE)) >= 2 AND regr_sxx(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag14 AS DOUBLE)) * regr_syy(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag14 AS DOUBLE)) > 0
         THEN regr_sxy(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag14 AS DOUBLE)) / sqrt(regr_sxx(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag14 AS DOUBLE)) * regr_syy(CAST(qty_lag28 AS DOUBLE), CAST(qty_lag14 AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'B' AS set, 'total_quantity' AS column_a, 'rolling_mean_7' AS column_b, regr_count(CAST(rolling_mean_7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(rolling_mean_7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(rolling_mean_7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(rolling_mean_7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(rolling_mean_7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(rolling_mean_7 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(rolling_mean_7 AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'B' AS set, 'total_quantity' AS column_a, 'rolling_mean_14' AS column_b, regr_count(CAST(rolling_mean_14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(rolling_mean_14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(rolling_mean_14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(rolling_mean_14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(rolling_mean_14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(rolling_mean_14 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(rolling_mean_14 AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'B' AS set, 'total_quantity' AS column_a, 'rolling_mean_30' AS column_b, regr_count(CAST(rolling_mean_30 AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(rolling_mean_30 AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(rolling_mean_30 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(rolling_mean_30 AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(rolling_mean_30 AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(rolling_mean_30 AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(rolling_mean_30 AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'B' AS set, 'rolling_mean_7' AS column_a, 'rolling_mean_14' AS column_b, regr_count(CAST(rolling_mean_14 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(rolling_mean_14 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) >= 2 AND regr_sxx(CAST(rolling_mean_14 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) * regr_syy(CAST(rolling_mean_14 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) > 0
         THEN regr_sxy(CAST(rolling_mean_14 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / sqrt(regr_sxx(CAST(rolling_mean_14 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) * regr_syy(CAST(rolling_mean_14 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'B' AS set, 'rolling_mean_7' AS column_a, 'rolling_mean_30' AS column_b, regr_count(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) >= 2 AND regr_sxx(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) * regr_syy(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) > 0
         THEN regr_sxy(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / sqrt(regr_sxx(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) * regr_syy(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'B' AS set, 'rolling_mean_14' AS column_a, 'rolling_mean_30' AS column_b, regr_count(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) >= 2 AND regr_sxx(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) * regr_syy(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) > 0
         THEN regr_sxy(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / sqrt(regr_sxx(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) * regr_syy(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'C' AS set, 'total_quantity' AS column_a, 'avg_selling_price' AS column_b, regr_count(CAST(avg_selling_price AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(avg_selling_price AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_selling_price AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(avg_selling_price AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(avg_selling_price AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_selling_price AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(avg_selling_price AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'C' AS set, 'total_quantity' AS column_a, 'price_change_pct' AS column_b, regr_count(CAST(price_change_pct AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(price_change_pct AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(price_change_pct AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(price_change_pct AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(price_change_pct AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(price_change_pct AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(price_change_pct AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'C' AS set, 'total_quantity' AS column_a, 'discount_rate' AS column_b, regr_count(CAST(discount_rate AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(discount_rate AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(discount_rate AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(discount_rate AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(discount_rate AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(discount_rate AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(discount_rate AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
UNION ALL
SELECT 'C' AS set, 'total_quantity' AS column_a, 'demand_cov' AS column_b, regr_count(CAST(demand_cov AS DOUBLE), CAST(total_quantity AS DOUBLE)) AS n_rows,
    CASE WHEN regr_count(CAST(demand_cov AS DOUBLE), CAST(total_quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_cov AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(demand_cov AS DOUBLE), CAST(total_quantity AS DOUBLE)) > 0
         THEN regr_sxy(CAST(demand_cov AS DOUBLE), CAST(total_quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_cov AS DOUBLE), CAST(total_quantity AS DOUBLE)) * regr_syy(CAST(demand_cov AS DOUBLE), CAST(total_quantity AS DOUBLE))) END AS correlation
FROM ml_features
