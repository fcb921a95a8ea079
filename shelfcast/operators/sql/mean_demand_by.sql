-- needs: ml_features
SELECT 'day_of_week' AS dimension, CAST(day_of_week AS VARCHAR) AS level, avg(total_quantity) AS mean_quantity, count(*) AS n_rows FROM ml_features GROUP BY 2
UNION ALL
SELECT 'month', CAST(month AS VARCHAR), avg(total_quantity), count(*) FROM ml_features GROUP BY 2
UNION ALL
SELECT 'has_discount', CAST(has_discount AS VARCHAR), avg(total_quantity), count(*) FROM ml_features GROUP BY 2
UNION ALL
SELECT 'abc_xyz_class', abc_xyz_class, avg(total_quantity), count(*) FROM ml_features GROUP BY 2
UNION ALL
SELECT 'abc_class', abc_class, avg(total_quantity), count(*) FROM ml_features GROUP BY 2
