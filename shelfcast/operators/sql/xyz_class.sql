-- needs: product_demand_stats
SELECT product_id, coalesce(cov, 0) AS cov,
    CASE WHEN coalesce(cov, 0) < 0.5 THEN 'X'
         WHEN coalesce(cov, 0) < 1.0 THEN 'Y'
         ELSE 'Z' END AS xyz_class
FROM product_demand_stats
