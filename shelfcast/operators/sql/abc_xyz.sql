-- needs: product_demand_stats, abc_class, xyz_class
SELECT s.product_id, s.total_revenue, s.mean_daily_qty, s.std_daily_qty,
    x.cov, a.abc_class, x.xyz_class, a.abc_class || x.xyz_class AS abc_xyz_class
FROM product_demand_stats s
JOIN abc_class a USING (product_id)
JOIN xyz_class x USING (product_id)
