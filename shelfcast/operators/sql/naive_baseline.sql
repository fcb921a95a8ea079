-- needs: split_features
SELECT 'naive_lag7' AS model, 'test' AS split, count(*) AS n_rows,
    avg(abs(CAST(total_quantity AS DOUBLE) - qty_lag7)) AS mae,
    sqrt(avg((CAST(total_quantity AS DOUBLE) - qty_lag7) ^ 2)) AS rmse,
    100 * avg(abs((CAST(total_quantity AS DOUBLE) - qty_lag7)
                  / CASE WHEN total_quantity = 0 THEN 1 ELSE total_quantity END)) AS mape
FROM split_features WHERE split = 'test'
