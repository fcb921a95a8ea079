-- needs: sales_daily, expanding_mean, calendar_features, lag_features, rolling_features, price_change_pct, clean_products, abc_xyz
SELECT sale_date, product_id, total_quantity, product_avg_qty, avg_selling_price,
    total_discount, avg_landing_cost, avg_margin_pct, has_discount, discount_rate, num_orders, num_cities,
    c.* EXCLUDE (sale_date, product_id), l.* EXCLUDE (sale_date, product_id), r.* EXCLUDE (sale_date, product_id),
    price_change_pct, l0_category_id, l1_category_id, l2_category_id, brand_name,
    CAST(sale_date - (SELECT min(e.sale_date) FROM sales_daily e WHERE e.product_id = d.product_id) AS INTEGER)
        AS product_age_days,
    abc_class, xyz_class, abc_xyz_class, cov AS demand_cov
FROM sales_daily d
JOIN expanding_mean USING (sale_date, product_id)
JOIN calendar_features c USING (sale_date, product_id)
JOIN lag_features l USING (sale_date, product_id)
JOIN rolling_features r USING (sale_date, product_id)
JOIN price_change_pct USING (sale_date, product_id)
JOIN clean_products USING (product_id)
JOIN abc_xyz USING (product_id)
