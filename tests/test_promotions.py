"""Promotions against a plain loop over each product's days."""

import datetime
import os
import statistics

import pytest

from shelfcast.operators import promotions


def _plain(days):
    """(start, end, days, units, regular price, baseline, uplift) of one product."""
    regular = [statistics.median([p for *_, p in days[max(0, k - 28) : k]]) if k else None for k in range(len(days))]
    low = [r is not None and p < 0.95 * r for (*_, p), r in zip(days, regular)]
    found = []
    for k, (date, units, _) in enumerate(days):
        if low[k] and low[k - 1]:
            found[-1][1], found[-1][2], found[-1][3] = date, found[-1][2] + 1, found[-1][3] + units
        elif low[k]:
            ordinary = [q for (_, q, _), promoted in list(zip(days, low))[:k] if not promoted][-28:]
            found.append([date, date, 1, units, regular[k], sum(ordinary) / len(ordinary)])
    return [(*f, f[3] / f[2] / f[5] - 1) for f in found]


def _assert_plain(daily, found):
    by_product = {}
    for r in sorted(daily.collect(), key=lambda r: r.sale_date):
        by_product.setdefault(r.product_id, []).append((r.sale_date, r.total_quantity, r.net_price))
    expected = {(k, f[0]): f for k, days in by_product.items() for f in _plain(days)}
    rows = {(r.product_id, r.start_date): tuple(r)[1:] for r in found.collect()}
    assert rows.keys() == expected.keys() and rows
    for key, row in rows.items():
        assert row[:4] == expected[key][:4] and row[4:] == pytest.approx(expected[key][4:], rel=1e-9)


def test_runs_of_low_prices(spark):
    start = datetime.date(2024, 1, 1)
    prices = [10.0, 9.0, 9.0, 10.0, 9.4, 10.0] + [10.0] * 30 + [8.0] * 35 + [10.0, 7.0]
    rows = [(k, start + datetime.timedelta(2 * d), 3 + d % 4 + k, p) for k in (1, 2) for d, p in enumerate(prices)]
    daily = spark.createDataFrame([*rows, (3, start, 5, 1.0)], "product_id int, sale_date date, total_quantity long, net_price double")
    _assert_plain(daily, promotions.promotion_uplift(daily))
