-- needs: sales_daily
SELECT sale_date, product_id,
    (avg_selling_price - lag(avg_selling_price, 1) OVER w)
        / nullif(lag(avg_selling_price, 1) OVER w, 0) AS price_change_pct
FROM sales_daily
WINDOW w AS (PARTITION BY product_id ORDER BY sale_date)
