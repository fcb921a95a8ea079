-- needs: sales_daily
SELECT sale_date, product_id,
    coalesce(avg(total_quantity) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS rolling_mean_7,
    coalesce(avg(total_quantity) OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING), 0) AS rolling_mean_14,
    coalesce(avg(total_quantity) OVER (w ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING), 0) AS rolling_mean_30,
    coalesce(stddev_samp(total_quantity) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS rolling_std_7,
    coalesce(stddev_samp(total_quantity) OVER (w ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING), 0) AS rolling_std_30,
    CAST(coalesce(max(total_quantity) OVER (w ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rolling_max_30
FROM sales_daily
WINDOW w AS (PARTITION BY product_id ORDER BY sale_date)
