"""Reports and estimates derived from other tables agree with them."""

import os

import pandas as pd
import pytest

from shelfcast.operators import elasticity
from shelfcast.plans import jobs
from shelfcast.sources import layers


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_every_product_has_its_sales_statistics(spark, folder):
    dimension = jobs.product_dimension(spark, folder).toPandas().set_index("product_id")
    sales = jobs.sales_daily(spark, folder).toPandas()
    assert set(dimension.index) == set(jobs.clean_products(spark, folder).toPandas().product_id) and dimension.index.is_unique
    by_product = dict(list(sales.groupby("product_id")))
    for product, row in dimension.iterrows():
        own = by_product.get(product)
        if own is None:
            assert pd.isna(row.first_sale_date) and pd.isna(row.total_revenue)
            continue
        assert (row.first_sale_date, row.last_sale_date, row.active_days) == (own.sale_date.min(), own.sale_date.max(), len(own))
        assert row.total_revenue == pytest.approx((own.total_quantity * own.avg_selling_price.astype(float)).sum())
        assert row.avg_daily_qty == pytest.approx(own.total_quantity.mean())


def test_the_price_sample_is_drawn_from_all_varying_rows(spark, folder):
    rows = jobs.price_varying_rows(spark, folder)
    sample = jobs.price_demand_sample(spark, folder)
    columns = sample.columns
    assert sample.count() == min(5000, rows.count()) == sample.select("sale_date", "product_id").distinct().count()
    assert sample.exceptAll(rows.select(columns)).isEmpty()
    assert sample.exceptAll(jobs.price_demand_sample(spark, folder)).isEmpty()


def test_estimated_reach_is_close_to_the_exact_counts(spark, folder):
    exact = jobs.sales_daily(spark, folder).toPandas().set_index(["sale_date", "product_id"])
    found = jobs.approx_daily_reach(spark, folder).toPandas().set_index(["sale_date", "product_id"]).loc[exact.index]
    for estimate, count in (("approx_orders", "num_orders"), ("approx_customers", "num_customers")):
        error = (found[estimate] - exact[count]).abs()
        assert (error <= (0.05 * exact[count]).clip(lower=1)).mean() >= 0.99
        assert (error <= (0.15 * exact[count]).clip(lower=2)).all()


def test_overview_of_elasticities(spark):
    fits = spark.createDataFrame([("elastic", 0.5, -2.0), ("elastic", 0.7, -1.0), ("inelastic", 0.1, -0.3)], "elasticity_label string, r2 double, price_elasticity double")
    found = {r.elasticity_label: tuple(r)[1:] for r in elasticity.elasticity_overview(fits).collect()}
    assert found["elastic"] == pytest.approx((2, 0.6, 0.5, 0.7, -1.5))
    assert found["all"] == pytest.approx((3, 1.3 / 3, 0.1, 0.7, -1.1)) and len(found) == 3


def test_a_csv_report_is_one_sorted_file(spark, scratch):
    path = os.path.join(scratch, "report")
    layers.write_csv_report(spark.createDataFrame([(2, "b, c"), (1, None)], "n int, name string"), path, order_by=["n"])
    (file,) = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, file), encoding="utf-8") as report:
        assert report.read().splitlines() == ["n,name", "1,", '2,"b, c"']
