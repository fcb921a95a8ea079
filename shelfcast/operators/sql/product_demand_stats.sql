-- needs: sales_daily
SELECT product_id,
    sum(total_quantity * avg_selling_price) AS total_revenue,
    avg(total_quantity) AS mean_daily_qty,
    stddev_samp(total_quantity) AS std_daily_qty,
    stddev_samp(total_quantity) / nullif(avg(total_quantity), 0) AS cov
FROM sales_daily
GROUP BY product_id
