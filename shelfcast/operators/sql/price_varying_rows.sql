-- needs: ml_features
SELECT sale_date, product_id, l1_category_id, avg_selling_price, total_quantity,
    ln(1 + avg_selling_price) AS log_price, ln(1 + total_quantity) AS log_quantity
FROM ml_features
WHERE product_id IN (SELECT product_id FROM ml_features GROUP BY product_id
                     HAVING count(DISTINCT avg_selling_price) > 3)
