-- needs: latest_features
SELECT r.request_id, r.product_id,
    CASE WHEN l.product_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
    l.abc_class, l.xyz_class, l.abc_xyz_class, l.demand_cov
FROM (SELECT DISTINCT request_id, product_id FROM api_requests WHERE route = 'segment') r
LEFT JOIN latest_features l ON l.product_id = r.product_id
