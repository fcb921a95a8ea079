-- needs: ml_features
SELECT sale_date, CAST(sum(total_quantity) AS BIGINT) AS total_quantity, count(*) AS n_products
FROM ml_features GROUP BY sale_date
