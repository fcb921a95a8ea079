-- needs: sales_daily
SELECT sale_date, product_id,
    coalesce(avg(total_quantity) OVER (PARTITION BY product_id ORDER BY sale_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS product_avg_qty
FROM sales_daily
