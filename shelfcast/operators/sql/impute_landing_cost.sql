-- Product-mean cost for lines dropped only for a missing cost.
SELECT m.id, m.product_id,
    (SELECT CAST(sum(d.total_weighted_landing_price) AS DOUBLE) / count(*)
       FROM (SELECT DISTINCT * FROM order_lines) d
      WHERE d.product_id = m.product_id
        AND d.total_weighted_landing_price >= 0
        AND d.procured_quantity > 0) AS imputed_landing_cost
FROM (SELECT DISTINCT id, product_id FROM order_lines
      WHERE total_weighted_landing_price IS NULL AND date_ IS NOT NULL
        AND product_id IS NOT NULL AND procured_quantity > 0
        AND unit_selling_price >= 0) m
