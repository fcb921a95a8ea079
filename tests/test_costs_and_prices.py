"""Missing costs, order lines from CSV and price scenarios on made-up rows."""

import datetime
import os
from decimal import Decimal

import pytest

from shelfcast.operators import cleaning, elasticity
from shelfcast.sources import tables
from shelfcast.sources.schemas import ORDER_LINES

DAY = datetime.date(2024, 5, 1)


def _line(key, product, units, price, cost, city="Paris", date=DAY):
    money = lambda x, places: None if x is None else Decimal(x).quantize(Decimal(places))
    return (key, 1, 1, date, city, 10, 20, 30, units, money(price, "0.01"), Decimal("0.00"), product, money(cost, "0.000001"))


def test_costs_follow_the_price(spark):
    rows = [
        _line(1, 1, 2, 10, 12), _line(1, 1, 2, 10, 12), _line(2, 1, 1, 20, 16), _line(3, 1, 3, 10, None), _line(3, 1, 3, 10, None),
        _line(4, 1, 1, 0, None), _line(5, 2, 1, 10, None), _line(6, 3, 5, 0, 7), _line(7, 3, 1, 10, None),
        _line(8, None, 1, 10, None), _line(9, 1, 0, 10, None), _line(10, 1, 9, 10, -5), _line(11, 1, 9, 10, 5, date=None),
    ]
    found = {r.id: r for r in cleaning.landing_cost_from_price(spark.createDataFrame(rows, ORDER_LINES)).collect()}
    assert set(found) == {3, 4, 5, 7}
    assert found[3].cost_share == pytest.approx(0.7) and found[3].estimated_landing_cost == pytest.approx(21)
    assert found[4].estimated_landing_cost == 0
    # Without a share of their own: 35 of cost on lines worth 40.
    assert found[5].cost_share == found[7].cost_share == pytest.approx(35 / 40)


def test_order_lines_survive_csv(spark, scratch):
    cities = [None, "", "  Paris ", 'a "b", c', "back\\slash", "two\nlines", "Nîmes", "Nîmes", '"', "\\"]
    rows = [_line(k, k, -1, "0.10", "0.123456", city=c) for k, c in enumerate(cities)] + [_line(1, 1, 1, 0, None, city="")] * 2
    table = spark.createDataFrame(rows, ORDER_LINES)
    path = os.path.join(scratch, "lines")
    writer = table.write.option("header", True).option("escape", '"').option("emptyValue", '""')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    found = tables.read_order_lines_csv(spark, path)
    expected = table.drop("unnamed_0_1", "unnamed_0")
    assert found.dtypes == expected.dtypes
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_units_fall_as_prices_rise(spark):
    schema = "product_id int, price double, unit_cost double, demand_q50 double, price_elasticity double"
    rows = elasticity.price_scenarios(spark.createDataFrame([(1, 10.0, 6.0, 8.0, -1.5), (2, 5.0, 6.0, 0.1, -3.0)], schema)).collect()
    for product, demand, price, e in ((1, 8.0, 10.0, -1.5), (2, 0.1, 5.0, -3.0)):
        own = sorted((r for r in rows if r.product_id == product), key=lambda r: r.change_pct)
        assert [r.change_pct for r in own] == list(range(-20, 21, 5)) and own[4].expected_units == demand
        assert all(a.expected_units >= b.expected_units >= 0 for a, b in zip(own, own[1:]))
        for r in own:
            new = price * (1 + r.change_pct / 100)
            assert r.expected_units == pytest.approx(max(0, (1 + demand) * ((1 + new) / (1 + price)) ** e - 1))
            assert r.profit == pytest.approx((new - 6) * r.expected_units) and r.revenue == pytest.approx(new * r.expected_units)
