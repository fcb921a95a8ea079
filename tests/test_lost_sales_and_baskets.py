"""Stock-outs, shared orders and category effects against plain loops."""

import os
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from shelfcast.operators import baskets, daily
from shelfcast.plans import jobs

DAY = timedelta(days=1)


def _closing_stock(counts):
    last = {}
    for r in sorted(counts.collect(), key=lambda r: r.count_id):
        if r.units_on_hand is not None:
            last[r.product_id, r.count_date] = r.units_on_hand
    return last


def _stock_outs(sales, stock):
    """{(product, start): (end, days, units a day, price)} day by day."""
    found = {}
    end = max([d for _, d in [*sales, *stock]])
    for product in {p for p, _ in sales}:
        day, opened, price, start = min(d for p, d in sales if p == product), [], None, None
        while day <= end:
            units, left = sales.get((product, day)), stock.get((product, day))
            if units is None and left is not None and left <= 0:
                start = start or day
                recent = opened[-28:]
                found[product, start] = (day, (day - start).days + 1, sum(recent) / len(recent), price)
            else:
                start = None
                if units is not None:
                    opened.append(units[0])
                    price = units[1]
                elif left is not None:
                    opened.append(0)
            day += DAY
    return found


def test_lost_sales_worked_example(spark):
    sales = spark.sql("select 1 product_id, date'2024-05-01' sale_date, 2L total_quantity, 10D avg_selling_price")
    counts = spark.sql(
        "select * from values (1, 1, date'2024-05-02', 3), (2, 1, date'2024-05-03', 0), (3, 1, date'2024-05-04', 0), (4, 1, date'2024-04-30', 0)"
        " as t(count_id, product_id, count_date, units_on_hand)"
    )
    [row] = daily.lost_sales(sales, counts).collect()
    assert (row.start_date, row.empty_days, row.daily_units, row.lost_units, row.lost_revenue) == (date(2024, 5, 3), 2, 1.0, 2.0, 20.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lost_sales_match_a_plain_loop(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    sold = {(r.product_id, r.sale_date): (r.total_quantity, float(r.avg_selling_price)) for r in jobs.sales_daily(spark, folder).collect()}
    stock = _closing_stock(spark.read.parquet(os.path.join(folder, "stock_counts.parquet")))
    expected = _stock_outs(sold, stock)
    found = {(r.product_id, r.start_date): r for r in jobs.lost_sales(spark, folder).collect()}
    assert found.keys() == expected.keys() and found
    for key, (end, days, units, price) in expected.items():
        row = found[key]
        assert (row.end_date, row.empty_days) == (end, days)
        assert (row.daily_units, row.price, row.lost_revenue) == pytest.approx((units, price, days * units * price))


def test_pairs_match_a_plain_count(spark, data_root):
    made = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (4, 1)], "order_id long, product_id int")
    pairs = {(r.product_a, r.product_b): r for r in baskets.bought_together(baskets.order_products(made)).collect()}
    assert tuple(pairs[1, 2])[2:] == (2, 3, 2, pytest.approx(4 / 3))

    folder = os.path.join(data_root, "odd")
    orders = {}
    for r in jobs.clean_sales(spark, folder).select("order_id", "product_id").collect():
        orders.setdefault(r.order_id, set()).add(r.product_id)
    single = Counter(p for products in orders.values() for p in products)
    both = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in jobs.bought_together(spark, folder).collect()}
    assert found == {(a, b): (n, single[a], single[b], pytest.approx(n * len(orders) / (single[a] * single[b]))) for (a, b), n in both.items()}
