-- needs: product_demand_stats
SELECT product_id, total_revenue, cumulative_share,
    CASE WHEN cumulative_share <= 0.80 THEN 'A'
         WHEN cumulative_share <= 0.95 THEN 'B'
         ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, total_revenue,
        sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
    FROM product_demand_stats
) r
