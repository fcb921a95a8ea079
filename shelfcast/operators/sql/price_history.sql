-- needs: clean_sales
SELECT
    sale_date,
    product_id,
    CAST(sum(selling_price) AS DOUBLE) / count(selling_price) AS avg_price,
    min(selling_price) AS min_price,
    max(selling_price) AS max_price,
    CAST(sum(landing_cost) AS DOUBLE) / count(landing_cost) AS avg_cost,
    CAST(sum(margin_pct) AS DOUBLE) / nullif(count(margin_pct), 0) AS margin_pct,
    CAST(sum(discount_amount) AS DOUBLE)
        / nullif(CAST(sum(selling_price * quantity) AS DOUBLE), 0) AS discount_rate,
    CASE WHEN sum(discount_amount) > 0 THEN 1 ELSE 0 END AS has_discount
FROM clean_sales
GROUP BY sale_date, product_id
