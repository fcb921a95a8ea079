-- needs: clean_sales
SELECT
    sale_date,
    product_id,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(sum(selling_price) AS DOUBLE) / count(selling_price) AS avg_selling_price,
    min(selling_price) AS min_selling_price,
    max(selling_price) AS max_selling_price,
    CAST(sum(discount_amount) AS DECIMAL(24,4)) AS total_discount,
    CAST(sum(landing_cost) AS DOUBLE) / count(landing_cost) AS avg_landing_cost,
    CAST(sum(gross_margin) AS DOUBLE) / count(gross_margin) AS avg_gross_margin,
    CAST(sum(margin_pct) AS DOUBLE) / nullif(count(margin_pct), 0) AS avg_margin_pct,
    count(DISTINCT order_id) AS num_orders,
    count(DISTINCT customer_key) AS num_customers,
    count(DISTINCT city_name) AS num_cities,
    CASE WHEN sum(discount_amount) > 0 THEN 1 ELSE 0 END AS has_discount,
    CAST(sum(discount_amount) AS DOUBLE)
        / nullif(CAST(sum(selling_price * quantity) AS DOUBLE), 0) AS discount_rate
FROM clean_sales
GROUP BY sale_date, product_id
