-- The standardised product master.
SELECT
    CAST(product_id AS INTEGER) AS product_id,
    lower(trim(product_name)) AS product_name,
    lower(trim(unit)) AS unit,
    lower(trim(product_type)) AS product_type,
    coalesce(lower(trim(brand_name)), 'unknown') AS brand_name,
    coalesce(lower(trim(manufacturer_name)), 'unknown') AS manufacturer_name,
    lower(trim(l0_category)) AS l0_category,
    lower(trim(l1_category)) AS l1_category,
    lower(trim(l2_category)) AS l2_category,
    CAST(l0_category_id AS INTEGER) AS l0_category_id,
    CAST(l1_category_id AS INTEGER) AS l1_category_id,
    CAST(l2_category_id AS INTEGER) AS l2_category_id
FROM product_catalog
WHERE product_id IS NOT NULL
