"""Profiling and exploratory tables: the data behind each chart or printout
of a data review, computed as Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.ranking import exact_quantiles


def _unpivot_structs(wide: DataFrame, rows: list[list]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``rows`` (each a
    list of aliased columns)."""
    return wide.select(F.inline(F.array(*[F.struct(*r) for r in rows])))


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, non-NULL count and table rows."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    rows = [
        [
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null_count"),
            F.col("_rows").alias("row_count"),
        ]
        for i, f in enumerate(fields)
    ]
    return _unpivot_structs(wide, rows)


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count of every column, in one pass."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    return _unpivot_structs(
        wide,
        [
            [F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("null_count")]
            for i, f in enumerate(fields)
        ],
    )


def _exact_sum(c: str, dtype: T.DataType):
    """Sum without overflow or order-dependent rounding for integer and
    decimal columns."""
    if isinstance(dtype, T.DecimalType):
        return F.sum(F.col(c).cast(T.DecimalType(38, dtype.scale)))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.sum(F.col(c).cast(T.DecimalType(38, 0)))
    return F.sum(F.col(c).cast("double"))


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, min, max, mean and sample deviation per column, in one pass."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(F.col(c)).alias(f"_n{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
            _exact_sum(c, types[c]).alias(f"_sum{i}"),
            F.stddev_samp(x).alias(f"_sd{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        [
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("n"),
            F.col(f"_min{i}").alias("min"),
            F.col(f"_max{i}").alias("max"),
            F.try_divide(F.col(f"_sum{i}").cast("double"), F.col(f"_n{i}").cast("double")).alias(
                "mean"
            ),
            F.col(f"_sd{i}").alias("std"),
        ]
        for i, c in enumerate(columns)
    ]
    return _unpivot_structs(wide, rows)


def describe_columns(df: DataFrame) -> DataFrame:
    """Numeric summaries with exact quartiles for numeric columns; distinct
    count and most frequent value (ties to the smallest) for text."""
    numeric = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DecimalType, T.DoubleType, T.FloatType))
    ]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    order = [f.name for f in df.schema.fields]

    long_num = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                    for c in numeric
                ]
            )
        ).alias("e")
    ).select("e.column_name", "e.v")
    basic = long_num.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quart = (
        exact_quantiles(long_num, ["column_name"], "v", [0.25, 0.5, 0.75])
        .groupBy("column_name")
        .pivot("probability", [0.25, 0.5, 0.75])
        .agg(F.first("value"))
    )
    quart = quart.toDF("column_name", "p25", "p50", "p75")
    num_out = basic.join(quart, "column_name", "left").select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
        F.lit(None).cast("bigint").alias("n_unique"),
        F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"),
    )

    long_txt = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in text]
            )
        ).alias("e")
    ).select("e.column_name", "e.v")
    value_counts = long_txt.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    known = F.col("v").isNotNull()
    txt_out = value_counts.groupBy("column_name").agg(
        F.sum(F.when(known, F.col("cnt")).otherwise(0)).alias("count"),
        F.count_if(known).alias("n_unique"),
        F.min_by(F.when(known, F.col("v")), F.when(known, F.struct(-F.col("cnt"), F.col("v")))).alias(
            "top"
        ),
        F.min_by(F.when(known, F.col("cnt")), F.when(known, F.struct(-F.col("cnt"), F.col("v")))).alias(
            "freq"
        ),
    )
    nulls = F.lit(None).cast("double")
    txt_out = txt_out.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        nulls.alias("mean"),
        nulls.alias("std"),
        nulls.alias("min"),
        nulls.alias("p25"),
        nulls.alias("p50"),
        nulls.alias("p75"),
        nulls.alias("max"),
        "n_unique",
        "top",
        "freq",
    )
    out = num_out.unionByName(txt_out)
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("column_name"))
    return out.orderBy(pos)


def histogram(df: DataFrame, series: list[str], bins: int = 100) -> DataFrame:
    """Equal-width histograms from min to max (last bin closed), empty bins
    included; a constant series spans value - 0.5 to value + 0.5."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("x")) for s in series])
        ).alias("e")
    ).select("e.series", "e.x").where(F.col("x").isNotNull())
    bounds = long.groupBy("series").agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    bounds = bounds.select(
        "series",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(k):
        return F.col("lo") + (k - 1) * F.col("w")

    # One row per series: small, and broadcast to place each value in a bin.
    placed = long.join(F.broadcast(bounds), "series")
    k0 = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1
    placed = placed.withColumn("_k", F.least(F.greatest(k0, F.lit(1)), F.lit(bins)))
    # Correct a bin guess that floating point put one off its edges.
    placed = placed.withColumn(
        "_k",
        F.when((F.col("_k") > 1) & (F.col("x") < edge(F.col("_k"))), F.col("_k") - 1)
        .when((F.col("_k") < bins) & (F.col("x") >= edge(F.col("_k") + 1)), F.col("_k") + 1)
        .otherwise(F.col("_k")),
    )
    counts = placed.groupBy("series", F.col("_k").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("series", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["series", "bin"], "left").select(
        "series",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def mean_demand_by(features: DataFrame) -> DataFrame:
    """Mean daily units by weekday, month, discount flag and classes, all
    five dimensions in one aggregation pass."""
    dims = ["day_of_week", "month", "has_discount", "abc_xyz_class", "abc_class"]
    long = features.select(
        "total_quantity",
        F.explode(
            F.array(
                *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dims]
            )
        ).alias("e"),
    ).select("e.dimension", "e.level", "total_quantity")
    return long.groupBy("dimension", "level").agg(
        F.avg("total_quantity").alias("mean_quantity"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def daily_demand(features: DataFrame) -> DataFrame:
    return features.groupBy("sale_date").agg(
        F.sum("total_quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("n_products"),
    )


def seasonal_decomposition(daily_totals: DataFrame, period: int = 7) -> DataFrame:
    """Additive decomposition of a daily series taken by position: centred
    moving-average trend, per-phase mean of the detrended values shifted to
    sum to zero, and the residual. Needs two full periods.

    The input has one row per calendar day, so its size is bounded by the
    calendar; the position window over it is the series' natural order.
    """
    half = period // 2
    w = Window.orderBy("sale_date")
    s = daily_totals.select(
        "sale_date",
        F.col("total_quantity").cast("double").alias("observed"),
        (F.row_number().over(w) - 1).alias("t"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("_n"),
    ).where(F.col("_n") >= 2 * period)
    centred = w.rowsBetween(-half, half)
    s = s.withColumn(
        "trend",
        F.when(
            (F.col("t") >= half) & (F.col("t") < F.col("_n") - half),
            F.avg("observed").over(centred),
        ),
    ).withColumn("phase", F.col("t") % period)
    phase_means = (
        s.where(F.col("trend").isNotNull())
        .groupBy("phase")
        .agg(F.avg(F.col("observed") - F.col("trend")).alias("_pm"))
    )
    phase_means = phase_means.withColumn(
        "seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(F.lit(1)))
    )
    out = s.join(F.broadcast(phase_means.select("phase", "seasonal")), "phase", "left")
    return out.select(
        "sale_date",
        "observed",
        "trend",
        "seasonal",
        (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )


def correlation_pairs() -> list[tuple[str, str, str]]:
    a = ["total_quantity", "qty_lag1", "qty_lag7", "qty_lag14", "qty_lag28"]
    b = ["total_quantity", "rolling_mean_7", "rolling_mean_14", "rolling_mean_30"]
    c = ["avg_selling_price", "price_change_pct", "discount_rate", "demand_cov"]
    pairs = []
    for name, cols in (("A", a), ("B", b)):
        for i in range(len(cols)):
            for j in range(i + 1, len(cols)):
                pairs.append((name, cols[i], cols[j]))
    pairs += [("C", "total_quantity", x) for x in c]
    return pairs


def correlation_matrix(features: DataFrame) -> DataFrame:
    """Pearson correlations over pairwise-complete rows, one pass.

    Built from the centred sums of squares and products, so a constant
    column gives NULL instead of an error."""
    pairs = correlation_pairs()
    aggs = []
    for i, (_, x, y) in enumerate(pairs):
        xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
        aggs += [
            F.regr_count(ys, xs).alias(f"_n{i}"),
            F.regr_sxx(ys, xs).alias(f"_sxx{i}"),
            F.regr_syy(ys, xs).alias(f"_syy{i}"),
            F.regr_sxy(ys, xs).alias(f"_sxy{i}"),
        ]
    wide = features.agg(*aggs)
    rows = []
    for i, (s, x, y) in enumerate(pairs):
        den = F.sqrt(F.col(f"_sxx{i}") * F.col(f"_syy{i}"))
        rows.append(
            [
                F.lit(s).alias("set"),
                F.lit(x).alias("column_a"),
                F.lit(y).alias("column_b"),
                F.col(f"_n{i}").alias("n_rows"),
                F.when(
                    (F.col(f"_n{i}") >= 2) & (den > 0), F.col(f"_sxy{i}") / den
                ).alias("correlation"),
            ]
        )
    return _unpivot_structs(wide, rows)


def product_price_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("product_id").agg(
        F.countDistinct("avg_selling_price").alias("n_prices")
    )


def price_variation(features: DataFrame) -> DataFrame:
    """Distinct daily mean prices per product, summarised over products."""
    counts = product_price_counts(features)
    basic = counts.agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        F.avg("n_prices").alias("mean"),
        F.stddev_samp("n_prices").alias("std"),
        F.min("n_prices").cast("double").alias("min"),
        F.max("n_prices").cast("double").alias("max"),
    )
    stats = basic.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("statistic"), F.col(n).alias("value"))
                    for n in ("count", "mean", "std", "min", "max")
                ]
            )
        )
    )
    quarts = exact_quantiles(counts, [], "n_prices", [0.25, 0.5, 0.75]).select(
        F.concat((F.col("probability") * 100).cast("int").cast("string"), F.lit("%")).alias(
            "statistic"
        ),
        "value",
    )
    return stats.unionByName(quarts)


def price_varying_rows(features: DataFrame, min_prices: int = 3) -> DataFrame:
    """Feature rows of products with more than ``min_prices`` distinct daily
    prices, with log price and log demand."""
    varied = product_price_counts(features).where(F.col("n_prices") > min_prices)
    return features.join(varied.select("product_id"), "product_id", "left_semi").select(
        "sale_date",
        "product_id",
        "l1_category_id",
        "avg_selling_price",
        "total_quantity",
        F.log1p("avg_selling_price").alias("log_price"),
        F.log1p("total_quantity").alias("log_quantity"),
    )


def uniform_sample(df: DataFrame, n: int, seed: int, key: list[str]) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, every row equally
    likely, repeatable for a seed whatever the partitioning.

    Rows are ordered by a seeded hash of their key and the first n kept;
    Spark keeps only n candidates per task before merging.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return df.withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h")


def approx_daily_reach(sales: DataFrame, log_slots: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct orders and customers per product-day.

    A sketch starts with a few bytes and grows with the distinct values of its
    group up to about ``2 ** log_slots`` slots; the relative standard error is
    about ``1.04 / 2 ** (log_slots / 2)``."""
    reach = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column).cast("long"), log_slots))
    return sales.groupBy("sale_date", "product_id").agg(
        reach("order_id").alias("approx_orders"),
        reach("customer_key").alias("approx_customers"),
    )


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10000
) -> DataFrame:
    """One-pass approximate quantiles (Greenwald-Khanna sketches merged
    across tasks); rank error at most n / accuracy."""
    parr = F.array(*[F.lit(float(p)) for p in probs])
    wide = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), parr, accuracy).alias(f"_q{i}")
            for i, c in enumerate(columns)
        ]
    )
    rows = []
    for i, c in enumerate(columns):
        for j, p in enumerate(probs):
            rows.append(
                [
                    F.lit(c).alias("column_name"),
                    F.lit(float(p)).alias("probability"),
                    F.col(f"_q{i}")[j].alias("value"),
                ]
            )
    return _unpivot_structs(wide, rows)
