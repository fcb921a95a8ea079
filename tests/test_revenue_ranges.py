"""Running shares and quantiles over value ranges equal a direct computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import ranking, segments


@pytest.mark.parametrize("partitions", [1, 8, 200])
def test_shares_match_a_running_sum(spark, partitions):
    revenue = F.round(F.pow(F.rand(3), -1.2) * 10, 2)
    stats = spark.range(200_000).select(F.col("id").alias("product_id"), revenue.alias("total_revenue")).checkpoint()
    rows = stats.toPandas().sort_values(["total_revenue", "product_id"], ascending=[False, True])
    expected = (rows.total_revenue.cumsum() / rows.total_revenue.sum()).to_numpy()
    found = segments.cumulative_share(stats, buckets=partitions).toPandas().set_index("product_id").cumulative_share
    assert np.abs(found.loc[rows.product_id].to_numpy() - expected).max() < 1e-9


def test_quantiles_with_one_frequent_value(spark):
    value = F.when(F.col("id") % 3 == 0, 5.0).otherwise(F.rand(1) * 10)
    rows = spark.range(10_001).select((F.col("id") % 4).alias("g"), value.alias("v")).checkpoint()
    values = rows.toPandas()
    found = ranking.exact_quantiles(rows, ["g"], "v", [0.0, 0.25, 0.5, 1.0]).collect()
    assert len(found) == 16
    for row in found:
        assert np.isclose(row.value, np.quantile(values.v[values.g == row.g], row.probability))
