-- needs: split_features
SELECT fold, sale_date, role FROM (
    SELECT CAST(f.fold AS INTEGER) AS fold, d.sale_date,
        CASE WHEN d.r < d.n - (4 - f.fold) * (d.n // 4) THEN 'train'
             WHEN d.r <= d.n - (3 - f.fold) * (d.n // 4) - 1 THEN 'test' END AS role,
        d.n // 4 AS t
    FROM (SELECT sale_date, row_number() OVER (ORDER BY sale_date) - 1 AS r, count(*) OVER () AS n
          FROM (SELECT DISTINCT sale_date FROM split_features WHERE split = 'train') x) d,
         (SELECT unnest([1, 2, 3]) AS fold) f
) y WHERE role IS NOT NULL AND t > 0
