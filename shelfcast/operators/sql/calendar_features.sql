-- needs: sales_daily
SELECT sale_date, product_id,
    CAST(dayofweek(sale_date) AS INTEGER) AS day_of_week,
    CAST(month(sale_date) AS INTEGER) AS month,
    CAST(year(sale_date) AS INTEGER) AS year,
    CAST(dayofyear(sale_date) AS INTEGER) AS day_of_year,
    CAST(weekofyear(sale_date) AS INTEGER) AS week_of_year,
    CASE WHEN dayofweek(sale_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM sales_daily
