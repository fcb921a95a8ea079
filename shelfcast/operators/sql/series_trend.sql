-- needs: daily_demand
-- Daily totals by position with their centred 7-row mean (two full weeks needed).
SELECT sale_date, observed, t % 7 AS phase,
    CASE WHEN t >= 3 AND t < n - 3
         THEN avg(observed) OVER (ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    END AS trend
FROM (
    SELECT sale_date, CAST(total_quantity AS DOUBLE) AS observed,
        row_number() OVER (ORDER BY sale_date) - 1 AS t, count(*) OVER () AS n
    FROM daily_demand
) x
WHERE n >= 14
