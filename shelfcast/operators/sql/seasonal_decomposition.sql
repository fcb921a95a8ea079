-- needs: series_trend
SELECT s.sale_date, s.observed, s.trend, p.seasonal, s.observed - s.trend - p.seasonal AS residual
FROM series_trend s
LEFT JOIN (
    SELECT phase, pm - avg(pm) OVER () AS seasonal FROM (
        SELECT phase, avg(observed - trend) AS pm FROM series_trend
        WHERE trend IS NOT NULL GROUP BY phase
    ) g
) p USING (phase)
