-- Kept order lines with margins and their export id. The margin share is rounded half away
-- from zero with exact integer arithmetic (price in cents, cost in
-- millionths) so no binary rounding enters.
SELECT
    id,
    date_ AS sale_date,
    trim(city_name) AS city_name,
    order_id,
    cart_id,
    dim_customer_key AS customer_key,
    CAST(product_id AS INTEGER) AS product_id,
    procured_quantity AS quantity,
    CAST(unit_selling_price AS DECIMAL(14,4)) AS selling_price,
    CAST(total_discount_amount AS DECIMAL(14,4)) AS discount_amount,
    CAST(total_weighted_landing_price AS DECIMAL(14,4)) AS landing_cost,
    CAST(unit_selling_price - total_weighted_landing_price AS DECIMAL(14,4)) AS gross_margin,
    CASE WHEN unit_selling_price > 0 THEN
        CASE WHEN abs(r4) < 100000000
             THEN CAST(CAST(r4 AS DECIMAL(12,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4))
        END
    END AS margin_pct
FROM (
    SELECT *,
        sign(num) * ((2 * abs(num) + den) // (2 * den)) AS r4
    FROM (
        SELECT *,
            CAST((unit_selling_price - total_weighted_landing_price) * 1000000 AS HUGEINT) AS num,
            greatest(CAST(unit_selling_price * 100 AS HUGEINT), 1) AS den
        FROM order_lines
        WHERE date_ IS NOT NULL
          AND product_id IS NOT NULL
          AND procured_quantity > 0
          AND unit_selling_price >= 0
          AND total_weighted_landing_price >= 0
    ) scaled
) rounded
