"""Training rows without empty shelves, and alerts for falling stock. Sales and
counts are made up for the tests."""

import datetime
import os
import random
import statistics

from pyspark.sql import functions as F

from shelfcast.operators import daily, forecasting, stocked_days
from shelfcast.operators.forecasting import FORECAST_FEATURES
from shelfcast.plans.build import Tables
from shelfcast.sources import tables
from shelfcast.sources.schemas import STOCK_COUNTS

DAY = datetime.date(2024, 5, 1)


def counted(spark, rows):
    return spark.createDataFrame([(i, DAY + datetime.timedelta(d), p, n) for i, d, p, n in rows], STOCK_COUNTS)


def stocked(spark, data_dir, counts):
    rows = Tables(spark, data_dir).plain_features
    cutoff = rows.agg(F.date_sub(F.max("sale_date"), 30)).first()[0]
    return rows, cutoff, stocked_days.stocked_training_rows(rows, daily.closing_stock(counts), cutoff)


def test_without_counts_the_training_rows_stay(spark, data_root):
    rows, cutoff, found = stocked(spark, os.path.join(data_root, "sf0.001"), spark.createDataFrame([], STOCK_COUNTS))
    matrix = forecasting.training_matrix(rows).where(F.col("sale_date") <= F.lit(cutoff))
    assert found.exceptAll(matrix).isEmpty() and matrix.exceptAll(found).isEmpty() and not found.isEmpty()


def test_days_of_zero_demand_have_the_features_of_scoring(spark, data_root):
    folder = os.path.join(data_root, "odd")
    counts = tables.read_raw(spark, folder, "stock_counts")
    rows, cutoff, found = stocked(spark, folder, counts)
    found = {(r.product_id, r.sale_date): r for r in found.collect()}
    stock = {(r.product_id, r.count_date): r.closing_stock for r in daily.closing_stock(counts).collect()}
    sales: dict = {}
    for r in rows.orderBy("sale_date").collect():
        sales.setdefault(r.product_id, []).append(r)
    expected = set()
    for product, history in sales.items():
        dates = {r.sale_date for r in history}
        for offset in range((history[-1].sale_date - history[0].sale_date).days + 1):
            day = history[0].sale_date + datetime.timedelta(offset)
            left = stock.get((product, day))
            if day > cutoff or (left is None and day not in dates) or (left is not None and left <= 0):
                continue
            expected.add((product, day))
            if day in dates:
                continue
            row = found[product, day]
            values = dict(zip(FORECAST_FEATURES, row.features))
            before = [r for r in history if r.sale_date < day]
            units = [r.total_quantity for r in before]
            assert row.label == 0 and values["qty_lag1"] == units[-1]
            assert values["qty_lag7"] == (units[-7] if len(units) > 6 else 0)
            assert abs(values["rolling_mean_7"] - statistics.mean(units[-6:])) < 1e-9
            assert abs(values["rolling_std_7"] - (statistics.stdev(units[-6:]) if len(units) > 1 else 0)) < 1e-9
            assert abs(values["product_avg_qty"] - statistics.mean(units)) < 1e-9
            assert values["avg_selling_price"] == float(before[-1].avg_selling_price or 0)
            assert values["month"] == day.month and values["week_of_year"] == day.isocalendar().week
            assert values["product_age_days"] == offset and values["price_change_pct"] == 0
    assert set(found) == expected and any(r.label == 0 for r in found.values())
