"""Days without sales are told apart by the stock counted that day."""

import os

from shelfcast.operators import daily
from shelfcast.plans import jobs


def test_worked_example(spark):
    sales = spark.sql("select 7 product_id, explode(array(date'2024-05-01', date'2024-05-02', date'2024-05-06')) sale_date")
    counts = spark.createDataFrame(
        [(1, "2024-05-03", 7, 0), (2, "2024-05-03", 7, 4), (3, "2024-05-03", 7, None), (4, "2024-05-04", 7, 0), (5, "2024-05-05", 7, None)],
        "count_id long, day string, product_id long, units_on_hand int",
    ).selectExpr("*", "cast(day as date) count_date")
    found = {str(r.gap_date): (r.closing_stock, r.reason) for r in daily.stockout_gaps(sales, counts).collect()}
    assert found == {"2024-05-03": (4, "no_demand"), "2024-05-04": (0, "out_of_stock"), "2024-05-05": (None, "unknown")}


def test_gaps_and_sales_fill_the_calendar(spark, data_root):
    folder = os.path.join(data_root, "odd")
    gaps = jobs.stockout_gaps(spark, folder).toPandas().groupby("product_id").size()
    sold = jobs.sales_daily(spark, folder).toPandas().groupby("product_id").sale_date.agg(["min", "max", "size"])
    for product, row in sold.iterrows():
        assert gaps.get(product, 0) + row["size"] == (row["max"] - row["min"]).days + 1
