"""Small hand-built inputs with results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from shelfcast.operators import cleaning, daily, features, policy, profiling, segments

D = dt.date


def raw_lines(spark, rows):
    from shelfcast.sources.schemas import ORDER_LINES

    return spark.createDataFrame(rows, ORDER_LINES)


def line(i, day, city, product, qty, price, discount, cost, order=None):
    from decimal import Decimal

    def dec(x, places):
        return None if x is None else Decimal(str(x)).quantize(Decimal(10) ** -places)

    return (
        i, i, i, day, city, order or i, order or i, 100 + i, qty,
        dec(price, 2), dec(discount, 2), product, dec(cost, 6),
    )


def test_cleaning_daily_and_geo_example(spark):
    rows = [
        line(1, D(2022, 4, 1), " North ", 1, 2, 10, 1, 6),
        line(2, D(2022, 4, 1), "South", 1, 1, 20, 0, 25),
        line(3, D(2022, 4, 2), "North", 1, 1, 0, 0, 5),
        line(4, D(2022, 4, 2), "North", 1, 0, 10, 0, 6),
        line(5, D(2022, 4, 2), "North", 1, 1, -1, 0, 6),
        line(6, D(2022, 4, 2), "North", 1, 1, 10, 0, None),
        line(7, None, "North", 1, 1, 10, 0, 6),
        line(8, D(2022, 4, 2), "North", None, 1, 10, 0, 6),
    ]
    raw = raw_lines(spark, rows)
    sales = cleaning.clean_sales(raw)
    got = {r["city_name"] + str(r["sale_date"]): r for r in sales.collect()}
    assert len(got) == 3 and "North2022-04-01" in got
    first = got["North2022-04-01"]
    assert float(first["gross_margin"]) == 4 and float(first["margin_pct"]) == 0.4
    assert float(got["South2022-04-01"]["margin_pct"]) == -0.25
    assert got["North2022-04-02"]["margin_pct"] is None

    reasons = {r["id"]: r["reason"] for r in cleaning.rejected_sales_lines(raw).collect()}
    assert reasons == {
        4: "non_positive_quantity",
        5: "negative_price",
        6: "missing_cost",
        7: "missing_date",
        8: "missing_product",
    }

    d = daily.sales_daily(sales).orderBy("sale_date").collect()
    assert d[0]["total_quantity"] == 3 and d[0]["avg_selling_price"] == 15
    assert math.isclose(d[0]["avg_margin_pct"], 0.075)
    assert math.isclose(d[0]["discount_rate"], 0.025) and d[0]["num_cities"] == 2
    assert d[1]["total_quantity"] == 1 and d[1]["discount_rate"] is None

    sd = daily.sales_daily(sales)
    stats = segments.product_demand_stats(sd).first()
    assert stats["total_revenue"] == 45
    pcp = features.price_change_pct(sd).orderBy("sale_date").collect()
    assert pcp[0]["price_change_pct"] is None and pcp[1]["price_change_pct"] == -1
    geo = {r["city_name"]: r["geo_demand_index"] for r in segments.geo_demand_index(sd, daily.sales_daily_city(sales)).collect()}
    assert geo == {"North": 0.75, "South": 0.5}


def _daily_of(spark, qty_by_day, product=1):
    return spark.createDataFrame(
        [(d, product, q, 10.0, 0, 0.0) for d, q in qty_by_day],
        "sale_date date, product_id int, total_quantity bigint, avg_selling_price double, has_discount int, discount_rate double",
    )


def test_window_example(spark):
    days = [D(2022, 4, 1) + dt.timedelta(days=3 * i) for i in range(8)]
    sd = _daily_of(spark, list(zip(days, range(1, 9))))
    cols = sd.select(
        "sale_date",
        *features.lag_columns(),
        features.expanding_mean_column(),
        *features.rolling_columns(),
    ).orderBy("sale_date").collect()
    r1, r2, r8 = cols[0], cols[1], cols[7]
    assert (r1["qty_lag1"], r1["qty_lag7"], r1["product_avg_qty"], r1["rolling_mean_7"], r1["rolling_max_30"]) == (0, 0, 0, 0, 0)
    assert (r2["qty_lag1"], r2["product_avg_qty"], r2["rolling_mean_7"], r2["rolling_std_7"], r2["rolling_max_30"]) == (1, 1, 1, 0, 1)
    assert (r8["qty_lag1"], r8["qty_lag7"], r8["product_avg_qty"], r8["rolling_mean_7"], r8["rolling_max_30"]) == (7, 1, 4, 4.5, 7)
    assert math.isclose(r8["rolling_std_7"], 1.870829, rel_tol=1e-6)


def test_calendar_example(spark):
    df = spark.createDataFrame([(D(2022, 4, 3),), (D(2022, 1, 1),)], "sale_date date")
    rows = {r["sale_date"]: r for r in df.select("sale_date", *features.calendar_columns()).collect()}
    assert rows[D(2022, 4, 3)]["day_of_week"] == 0 and rows[D(2022, 4, 3)]["is_weekend"] == 1
    assert rows[D(2022, 1, 1)]["week_of_year"] == 52


@pytest.mark.parametrize(
    "revenues,expected",
    [([80, 15, 5], ["A", "B", "C"]), ([50, 50], ["A", "C"]), ([10], ["C"]), ([0, 0], ["C", "C"])],
)
def test_abc_examples(spark, revenues, expected):
    stats = spark.createDataFrame(
        [(i + 1, float(r)) for i, r in enumerate(revenues)], "product_id int, total_revenue double"
    )
    got = [r["abc_class"] for r in segments.abc_class(stats).orderBy("product_id").collect()]
    assert got == expected


@pytest.mark.parametrize("qty,expected", [([5], "X"), ([1, 2, 3], "Y"), ([1, 1, 1, 5], "Z")])
def test_xyz_examples(spark, qty, expected):
    days = [D(2022, 4, 1) + dt.timedelta(days=i) for i in range(len(qty))]
    stats = segments.product_demand_stats(_daily_of(spark, list(zip(days, qty))))
    assert segments.xyz_class(stats).first()["xyz_class"] == expected


def test_policy_table(spark):
    rows = [
        (5.0, 10.0, 20.0, -1.0, True, "AX", 12.0, 15, 75, "MEDIUM"),
        (5.0, 10.0, 20.0, -0.5, True, "AX", 10.0, 15, 65, "MEDIUM"),
        (0.0, 0.0, 0.0, -1.0, False, "CZ", 0.0, 0, 0, "LOW"),
        (20.0, 10.0, 10.0, -1.0, False, "CZ", 10.0, 1, 51, "CRITICAL"),
        (0.0, 10.0, 60.0, -1.0, False, "BZ", 10.0, 56, 105, "MEDIUM"),
    ]
    df = spark.createDataFrame(
        [r[:6] for r in rows],
        "q10 double, q50 double, q90 double, elasticity double, upcoming_discount boolean, abc_xyz string",
    )
    out = policy.apply_policy(df).collect()
    for got, exp in zip(out, rows):
        assert math.isclose(got["adjusted_demand"], exp[6])
        assert math.ceil(got["safety_stock"]) == exp[7]
        assert got["reorder_qty"] == exp[8]
        assert got["urgency"] == exp[9]
    # 'HIGH' needs a reorder point below 5 x q50, given directly.
    p = spark.createDataFrame([(1.0, 10.0, 40.0)], "q10 double, q50 double, p double")
    assert p.select(policy.urgency("q10", "q50", "p")).first()[0] == "HIGH"


def test_decomposition_example(spark):
    pattern = [3, -1, -2, 0, 1, -4, 3]
    rows = [(D(2022, 4, 1) + dt.timedelta(days=t), t + pattern[t % 7]) for t in range(21)]
    df = spark.createDataFrame(rows, "sale_date date, total_quantity bigint")
    out = profiling.seasonal_decomposition(df).orderBy("sale_date").collect()
    for t, r in enumerate(out):
        if 3 <= t <= 17:
            assert math.isclose(r["trend"], t, abs_tol=1e-9)
            assert math.isclose(r["residual"], 0, abs_tol=1e-9)
        else:
            assert r["trend"] is None and r["residual"] is None
        assert math.isclose(r["seasonal"], pattern[t % 7], abs_tol=1e-9)
    short = df.where(F.col("sale_date") < D(2022, 4, 14))
    assert profiling.seasonal_decomposition(short).count() == 0
