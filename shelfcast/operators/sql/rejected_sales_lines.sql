-- Lines staging drops, with the first rule each fails.
SELECT id, date_, product_id,
    CASE
        WHEN date_ IS NULL THEN 'missing_date'
        WHEN product_id IS NULL THEN 'missing_product'
        WHEN NOT (procured_quantity > 0) THEN 'non_positive_quantity'
        WHEN unit_selling_price < 0 THEN 'negative_price'
        WHEN total_weighted_landing_price IS NULL THEN 'missing_cost'
        WHEN total_weighted_landing_price < 0 THEN 'negative_cost'
    END AS reason
FROM order_lines
WHERE NOT coalesce(
    date_ IS NOT NULL AND product_id IS NOT NULL AND procured_quantity > 0
    AND unit_selling_price >= 0 AND total_weighted_landing_price >= 0, false)
