-- needs: ml_features
SELECT b.series, b.bin, b.lo + (b.bin - 1) * b.w AS bin_low, b.lo + b.bin * b.w AS bin_high,
    coalesce(c.cnt, 0) AS count
FROM (
    SELECT series, lo, w, unnest(range(1, 101)) AS bin FROM (
        SELECT series,
            CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
            ((CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)) / 100 AS w
        FROM (
            SELECT 'total_quantity' AS series, min(CAST(total_quantity AS DOUBLE)) AS lo0, max(CAST(total_quantity AS DOUBLE)) AS hi0 FROM ml_features
            UNION ALL
            SELECT 'demand_cov', min(demand_cov), max(demand_cov) FROM ml_features
        ) m
    ) bb
) b
LEFT JOIN (
    SELECT series, bin, count(*) AS cnt FROM (
        SELECT v.series,
            CASE WHEN k > 1 AND x < lo + (k - 1) * w THEN k - 1
                 WHEN k < 100 AND x >= lo + k * w THEN k + 1
                 ELSE k END AS bin
        FROM (
            SELECT s.series, s.x, m.lo, m.w,
                least(greatest(CAST(floor((s.x - m.lo) / m.w) AS INTEGER) + 1, 1), 100) AS k
            FROM (
                SELECT 'total_quantity' AS series, CAST(total_quantity AS DOUBLE) AS x FROM ml_features
                UNION ALL
                SELECT 'demand_cov', demand_cov FROM ml_features WHERE demand_cov IS NOT NULL
            ) s
            JOIN (
                SELECT series,
                    CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                    ((CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)) / 100 AS w
                FROM (
                    SELECT 'total_quantity' AS series, min(CAST(total_quantity AS DOUBLE)) AS lo0, max(CAST(total_quantity AS DOUBLE)) AS hi0 FROM ml_features
                    UNION ALL
                    SELECT 'demand_cov', min(demand_cov), max(demand_cov) FROM ml_features
                ) mm
            ) m USING (series)
        ) v
    ) placed
    GROUP BY series, bin
) c USING (series, bin)
