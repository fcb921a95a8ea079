"""Daily facts: distinct counts next to sums, and what counting repeats."""

import datetime
import re

from pyspark.sql import functions as F

from shelfcast.operators import cleaning, daily
from shelfcast.sources.schemas import ORDER_LINES

DAY = datetime.date(2024, 5, 1)


def _lines(spark, rows):
    """Cleaned lines of the same price, cost and discount."""
    given = spark.createDataFrame(rows, "date_ date, product_id long, city_name string, order_id long, dim_customer_key long, procured_quantity long")
    same = {"unit_selling_price": 10, "total_discount_amount": 0, "total_weighted_landing_price": 4}
    columns = [F.lit(same.get(f.name)) if f.name not in given.columns else F.col(f.name) for f in ORDER_LINES]
    return cleaning.clean_sales(given.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, ORDER_LINES)]))


def test_lines_without_a_city_are_counted_together(spark):
    lines = _lines(spark, [(DAY, 7, None, 1, 5, 2), (DAY, 7, None, 2, 5, 3), (DAY, 7, "Pune", 2, 6, 4)])
    found = {r.city_name: (r.total_quantity, r.num_orders, r.num_customers) for r in daily.sales_daily_city(lines).collect()}
    assert found == {None: (5, 2, 1), "Pune": (4, 1, 1)}
    (row,) = daily.sales_daily(lines).collect()
    assert (row.total_quantity, row.num_orders, row.num_customers, row.num_cities) == (9, 2, 2, 1)


def test_copies_for_counting_carry_no_sums(spark):
    for build in (daily.sales_daily, daily.sales_daily_city):
        plan = build(_lines(spark, [(DAY, 7, "Pune", 1, 5, 2)]))._jdf.queryExecution().optimizedPlan().toString()
        # No line is copied to be counted, and each is dealt to a task once.
        assert not re.findall(r"Expand .*", plan)
        assert len(re.findall(r"Repartition.*", plan)) == 1 and "Join" not in plan


def test_more_lines_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(daily, "ROWS_PER_TASK", 5)
    lines = _lines(spark, [(DAY, k % 40, "Pune", k, k % 3, 1) for k in range(100)]).cache()
    for build in (daily.sales_daily, daily.sales_daily_city):
        found = build(lines)
        assert found.rdd.getNumPartitions() > 20
        assert {(r.total_quantity, r.num_orders) for r in found.collect()} == {(2, 2), (3, 3)}


def test_dates_stay_together(spark, monkeypatch):
    monkeypatch.setattr(daily, "ROWS_PER_TASK", 50)
    days = [DAY + datetime.timedelta(k) for k in range(40)]
    lines = _lines(spark, [(day, k, "Pune", k % 3, k % 2, 1) for day in days for k in range(20)]).cache()
    for build in (daily.sales_daily, daily.sales_daily_city):
        found = build(lines, dates_together=True)
        tasks_of_dates = found.select("sale_date", F.spark_partition_id().alias("task")).distinct().count()
        assert tasks_of_dates <= len(days) + found.rdd.getNumPartitions()
        assert sorted(found.collect()) == sorted(build(lines).collect())
