-- needs: clean_products
SELECT p.product_id,
    CASE WHEN p.brand_name = 'unknown' AND t.top_brand IS NOT NULL THEN t.top_brand
         ELSE p.brand_name END AS brand_name,
    CASE WHEN p.manufacturer_name = 'unknown' AND p.brand_name <> 'unknown' AND m.maker IS NOT NULL
         THEN m.maker ELSE p.manufacturer_name END AS manufacturer_name,
    (p.brand_name = 'unknown' AND t.top_brand IS NOT NULL) AS brand_imputed,
    (p.manufacturer_name = 'unknown' AND p.brand_name <> 'unknown' AND m.maker IS NOT NULL)
        AS manufacturer_imputed
FROM clean_products p
LEFT JOIN (
    SELECT brand_name AS top_brand FROM clean_products
    WHERE brand_name NOT IN ('unknown', '')
    GROUP BY brand_name ORDER BY count(*) DESC, brand_name LIMIT 1
) t ON true
LEFT JOIN (
    SELECT brand_name, manufacturer_name AS maker FROM (
        SELECT brand_name, manufacturer_name,
               row_number() OVER (PARTITION BY brand_name
                                  ORDER BY count(*) DESC, manufacturer_name) AS r
        FROM clean_products
        WHERE manufacturer_name <> 'unknown' AND brand_name <> 'unknown'
        GROUP BY brand_name, manufacturer_name
    ) x WHERE r = 1
) m ON m.brand_name = p.brand_name
