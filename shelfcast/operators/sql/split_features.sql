-- needs: ml_features
SELECT *,
    CASE WHEN sale_date <= (SELECT max(sale_date) FROM ml_features) - INTERVAL 30 DAY
         THEN 'train' ELSE 'test' END AS split
FROM ml_features
