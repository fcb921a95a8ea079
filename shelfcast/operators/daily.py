"""Core layer: daily sales facts and the product dimension.

All aggregations start from ``clean_sales`` rows. Money is summed as exact
decimals, and means are the exact sum divided by the count as a double, so
results do not depend on how rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import mean_of_decimal

ROWS_PER_TASK = 250_000

SALES_DAILY_COLUMNS = [
    "sale_date",
    "product_id",
    "total_quantity",
    "avg_selling_price",
    "min_selling_price",
    "max_selling_price",
    "total_discount",
    "avg_landing_cost",
    "avg_gross_margin",
    "avg_margin_pct",
    "num_orders",
    "num_customers",
    "num_cities",
    "has_discount",
    "discount_rate",
]


def _discount_flag_and_rate(total_discount: str, line_value: str):
    return [
        F.when(F.col(total_discount) > 0, F.lit(1)).otherwise(F.lit(0)).alias("has_discount"),
        F.try_divide(
            F.col(total_discount).cast("double"), F.col(line_value).cast("double")
        ).alias("discount_rate"),
    ]


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal the rows to, so that tasks of a large table stay small."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_TASK + 1)


def _sums_and_counts(
    sales: DataFrame, keys: list[str], sums: list[Column], counted: dict[str, str], dates_together: bool
) -> DataFrame:
    """``sales`` grouped by ``keys`` with the aggregates ``sums`` and exact
    distinct counts (new column: counted column).

    Each line is dealt by key once, and everything after that happens in place:
    a group's lines are sorted by each counted column in turn, and the first line
    with a value counts for it. With ``dates_together`` a task gets neighbouring
    dates, so that its rows can be written by date as they are.
    """
    deal = sales.repartitionByRange if dates_together else sales.repartition
    lines = deal(tasks_for(sales), *keys)
    for name, column in counted.items():
        place = F.row_number().over(Window.partitionBy(*keys, column).orderBy(column))
        lines = lines.withColumn(name, F.when(place == 1, F.col(column)))
    return lines.groupBy(*keys).agg(*sums, *[F.count(name).alias(name) for name in counted])


def sales_daily(sales: DataFrame, dates_together: bool = False) -> DataFrame:
    """One row per (sale_date, product_id) with units, prices, discount,
    cost, margin and distinct orders, customers and cities."""
    sums = [
        F.sum("quantity").alias("total_quantity"),
        mean_of_decimal("selling_price").alias("avg_selling_price"),
        F.min("selling_price").alias("min_selling_price"),
        F.max("selling_price").alias("max_selling_price"),
        F.sum("discount_amount").alias("total_discount"),
        mean_of_decimal("landing_cost").alias("avg_landing_cost"),
        mean_of_decimal("gross_margin").alias("avg_gross_margin"),
        mean_of_decimal("margin_pct").alias("avg_margin_pct"),
        F.sum(F.col("selling_price") * F.col("quantity")).alias("_line_value"),
    ]
    counted = {"num_orders": "order_id", "num_customers": "customer_key", "num_cities": "city_name"}
    return _sums_and_counts(sales, ["sale_date", "product_id"], sums, counted, dates_together).select(
        *SALES_DAILY_COLUMNS[:-2], *_discount_flag_and_rate("total_discount", "_line_value")
    )


def sales_daily_city(sales: DataFrame, dates_together: bool = False) -> DataFrame:
    """One row per (sale_date, product_id, city_name); a NULL city is its own group."""
    sums = [
        F.sum("quantity").alias("total_quantity"),
        mean_of_decimal("selling_price").alias("avg_selling_price"),
        F.sum("discount_amount").alias("total_discount"),
    ]
    counted = {"num_orders": "order_id", "num_customers": "customer_key"}
    return _sums_and_counts(sales, ["sale_date", "product_id", "city_name"], sums, counted, dates_together)


def price_history_from_daily(daily: DataFrame) -> DataFrame:
    """Daily price record per product, derived from ``sales_daily``.

    The daily table already holds every aggregate the price record needs,
    so the order lines are not grouped a second time.
    """
    return daily.select(
        "sale_date",
        "product_id",
        F.col("avg_selling_price").alias("avg_price"),
        F.col("min_selling_price").alias("min_price"),
        F.col("max_selling_price").alias("max_price"),
        F.col("avg_landing_cost").alias("avg_cost"),
        F.col("avg_margin_pct").alias("margin_pct"),
        "discount_rate",
        "has_discount",
    )


def revenue_term(qty: str = "total_quantity", price: str = "avg_selling_price"):
    """Daily revenue as units times the daily mean price, held as a decimal
    so that sums over days are exact and independent of row order."""
    return (F.col(qty) * F.col(price)).cast("decimal(38,12)")


def product_sales_stats(daily: DataFrame) -> DataFrame:
    return daily.groupBy("product_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        # sales_daily holds one row per product-day, so a plain count is the
        # number of distinct sale dates without a distinct aggregation.
        F.count("sale_date").alias("active_days"),
        F.sum(revenue_term()).cast("double").alias("total_revenue"),
        F.avg("total_quantity").alias("avg_daily_qty"),
    )


def product_dimension(products: DataFrame, daily: DataFrame) -> DataFrame:
    """Every cleaned product with first and last sale date, active days,
    revenue and mean daily units (NULL statistics for unsold products).

    The daily facts are aggregated to one row per product before the join,
    so only product-sized tables meet.
    """
    return products.join(product_sales_stats(daily), "product_id", "left")


def closing_stock(counts: DataFrame) -> DataFrame:
    """The stock of each product at the end of each counted day: of several
    counts the last one with a value holds."""
    return (
        counts.where("units_on_hand is not null")
        .groupBy(F.col("product_id").cast("int").alias("product_id"), "count_date")
        .agg(F.max_by("units_on_hand", "count_id").alias("closing_stock"))
    )


def stockout_gaps(daily: DataFrame, counts: DataFrame) -> DataFrame:
    """The days without sales between each product's first and last sale, with
    the stock counted that day, so that zero demand can be told from empty
    shelves.

    A day without a count has the reason ``unknown``.
    """
    after = F.lead("sale_date").over(Window.partitionBy("product_id").orderBy("sale_date"))
    gaps = (
        daily.select("product_id", "sale_date", after.alias("_next"))
        .where(F.datediff("_next", "sale_date") > 1)
        .select("product_id", F.explode(F.sequence(F.date_add("sale_date", 1), F.date_sub("_next", 1))).alias("gap_date"))
    )
    stock = closing_stock(counts).withColumnRenamed("count_date", "gap_date")
    closing = F.col("closing_stock")
    reason = F.when(closing.isNull(), "unknown").when(closing <= 0, "out_of_stock").otherwise("no_demand")
    return gaps.join(stock, ["product_id", "gap_date"], "left").withColumn("reason", reason)


def lost_sales(daily: DataFrame, counts: DataFrame, level_days: int = 28) -> DataFrame:
    """One row per stock-out with the units and revenue it cost.

    A stock-out is a longest run of successive days without sales on which no
    stock was counted, from the product's first sale on. What it cost follows
    from the mean units of the last ``level_days`` days the product could be
    bought; days with stock but no sales count as 0 units. Days without sales
    and without a count are left out and end a run.
    """
    sold = daily.select("product_id", F.col("sale_date").alias("day"), "total_quantity", F.col("avg_selling_price").cast("double").alias("price"))
    days = sold.join(closing_stock(counts).withColumnRenamed("count_date", "day"), ["product_id", "day"], "full")
    product = Window.partitionBy("product_id")
    by_day = product.orderBy("day")
    first_sale = F.min(F.when(F.col("total_quantity").isNotNull(), F.col("day"))).over(product)
    is_open = F.col("total_quantity").isNotNull() | (F.col("closing_stock") > 0)
    days = days.withColumn("_first", first_sale).where("day >= _first").withColumn("_open", is_open)
    recent = Window.partitionBy("product_id", "_open").orderBy("day")
    level = F.avg(F.coalesce("total_quantity", F.lit(0))).over(recent.rowsBetween(1 - level_days, 0))
    stock_outs = (
        days.withColumn("_level", F.when(F.col("_open"), level))
        # Successive days of one kind share the date their numbering started from.
        .withColumn("_run", F.date_sub("day", F.row_number().over(recent)))
        .withColumn("daily_units", F.last("_level", ignorenulls=True).over(by_day))
        .withColumn("price", F.last("price", ignorenulls=True).over(by_day))
        .where("not _open")
        .groupBy("product_id", "_run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.count("*").alias("empty_days"),
            F.first("daily_units").alias("daily_units"),
            F.first("price").alias("price"),
        )
    )
    lost = F.col("empty_days") * F.col("daily_units")
    return stock_outs.drop("_run").withColumn("lost_units", lost).withColumn("lost_revenue", lost * F.col("price"))
