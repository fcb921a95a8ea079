-- needs: sales_daily
SELECT sale_date, product_id,
    CAST(coalesce(lag(total_quantity, 1) OVER w, 0) AS BIGINT) AS qty_lag1,
    CAST(coalesce(lag(total_quantity, 7) OVER w, 0) AS BIGINT) AS qty_lag7,
    CAST(coalesce(lag(total_quantity, 14) OVER w, 0) AS BIGINT) AS qty_lag14,
    CAST(coalesce(lag(total_quantity, 28) OVER w, 0) AS BIGINT) AS qty_lag28,
    coalesce(lag(avg_selling_price, 1) OVER w, 0) AS price_lag1,
    coalesce(lag(avg_selling_price, 7) OVER w, 0) AS price_lag7,
    CAST(coalesce(lag(has_discount, 1) OVER w, 0) AS INTEGER) AS discount_lag1,
    coalesce(lag(discount_rate, 1) OVER w, 0) AS discount_rate_lag1
FROM sales_daily
WINDOW w AS (PARTITION BY product_id ORDER BY sale_date)
