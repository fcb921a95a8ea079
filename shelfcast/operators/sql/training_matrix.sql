-- needs: ml_features
SELECT sale_date, product_id,
    [coalesce(CAST(day_of_week AS DOUBLE), 0), coalesce(CAST(month AS DOUBLE), 0),
     coalesce(CAST(is_weekend AS DOUBLE), 0), coalesce(CAST(week_of_year AS DOUBLE), 0),
     coalesce(CAST(qty_lag1 AS DOUBLE), 0), coalesce(CAST(qty_lag7 AS DOUBLE), 0),
     coalesce(rolling_mean_7, 0), coalesce(rolling_std_7, 0), coalesce(avg_selling_price, 0),
     coalesce(discount_rate, 0), coalesce(CAST(has_discount AS DOUBLE), 0),
     coalesce(price_change_pct, 0), coalesce(product_avg_qty, 0),
     coalesce(CAST(product_id AS DOUBLE), 0), coalesce(CAST(l1_category_id AS DOUBLE), 0),
     coalesce(CAST(l2_category_id AS DOUBLE), 0), coalesce(CAST(product_age_days AS DOUBLE), 0)]
        AS features,
    ln(1 + total_quantity) AS label
FROM ml_features
