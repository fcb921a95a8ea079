"""Promotions found in the sales themselves: days on which a product's net
price is lower than usual, and what they did to its units.

All windows are per product over its days with sales, a history that is bounded
by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOOK_BACK_DAYS = 28
PRICE_LIMIT = 0.95


def daily_net_price(sales: DataFrame) -> DataFrame:
    """Units and net price (after discounts) of every product-day of cleaned
    order lines."""
    paid = F.sum(F.col("selling_price") * F.col("quantity")) - F.sum("discount_amount")
    return sales.groupBy("product_id", "sale_date").agg(
        F.sum("quantity").alias("total_quantity"),
        (paid.cast("double") / F.sum("quantity")).alias("net_price"),
    )


def _median(values: Column) -> Column:
    """The median of an array; NULL for an empty one."""

    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        return F.when(n > 0, (ordered[F.floor((n - 1) / 2).cast("int")] + ordered[F.floor(n / 2).cast("int")]) / 2)

    return F.transform(F.array(F.sort_array(values)), middle)[0]


def promotion_days(daily: DataFrame) -> DataFrame:
    """``daily`` with the ``regular_price`` (median of the 28 sales days before)
    and ``promoted``: whether the net price is over 5% below it. A product's
    first day has no regular price and is no promotion."""
    before = Window.partitionBy("product_id").orderBy("sale_date").rowsBetween(-LOOK_BACK_DAYS, -1)
    priced = daily.withColumn("regular_price", _median(F.collect_list("net_price").over(before)))
    low = F.col("net_price") < PRICE_LIMIT * F.col("regular_price")
    return priced.withColumn("promoted", F.coalesce(low, F.lit(False)))


def promotion_uplift(daily: DataFrame) -> DataFrame:
    """One row per promotion, a longest run of promoted sales days, with its
    units a day relative to the mean of the last 28 sales days before it that
    weren't promoted."""
    days = promotion_days(daily)
    by_date = Window.partitionBy("product_id").orderBy("sale_date")
    # The level after each ordinary day; a promotion takes the last one before it.
    ordinary = Window.partitionBy("product_id", "promoted").orderBy("sale_date").rowsBetween(1 - LOOK_BACK_DAYS, 0)
    level = F.when(~F.col("promoted"), F.avg("total_quantity").over(ordinary))
    starts = F.col("promoted") & ~F.lag("promoted", 1, False).over(by_date)
    runs = (
        days.withColumn("_level", level)
        .withColumn("_baseline", F.last("_level", ignorenulls=True).over(by_date))
        .withColumn("_run", F.sum(starts.cast("int")).over(by_date))
        .where("promoted")
        .groupBy("product_id", "_run")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            F.count("*").alias("promo_days"),
            F.sum("total_quantity").alias("promo_units"),
            F.min_by("regular_price", "sale_date").alias("regular_price"),
            F.min_by("_baseline", "sale_date").alias("baseline_units"),
        )
    )
    uplift = F.col("promo_units") / F.col("promo_days") / F.col("baseline_units") - 1
    return runs.drop("_run").withColumn("uplift", uplift)


def category_effect(promotions: DataFrame, daily: DataFrame, products: DataFrame) -> DataFrame:
    """Whether each promotion won sales for its category or took them from the
    other products there (``category_ratio`` of 1 or less).

    Both sides are compared with their level before: the product with that of
    ``promotion_uplift``, its category with the 28 calendar days before, or with
    as many as the data have. Products without a category are left out.
    """
    categories = products.where("l2_category_id is not null").select("product_id", "l2_category_id")
    sold = daily.select("product_id", F.col("sale_date").alias("day"), "total_quantity")
    in_category = sold.join(categories, "product_id").groupBy("l2_category_id", "day").agg(F.sum("total_quantity").alias("_all"))
    start = daily.agg(F.min("sale_date").alias("_earliest"))
    back = F.least(F.lit(LOOK_BACK_DAYS), F.datediff("start_date", "_earliest"))
    runs = promotions.join(categories, "product_id").crossJoin(F.broadcast(start)).withColumn("_back", back)
    # One row per day of the promotion and of the time before it.
    days = runs.select("*", F.explode(F.sequence(F.expr("date_sub(start_date, _back)"), "end_date")).alias("day"))
    days = days.join(in_category, ["l2_category_id", "day"], "left").join(sold, ["product_id", "day"], "left")
    sisters = F.coalesce("_all", F.lit(0)) - F.coalesce("total_quantity", F.lit(0))
    during = F.col("day") >= F.col("start_date")
    length = F.datediff("end_date", "start_date") + 1
    keys = ["product_id", "start_date", "end_date", "l2_category_id", "promo_units", "promo_days", "baseline_units", "_back"]
    sums = days.groupBy(*keys).agg(
        F.sum(F.when(during, sisters).otherwise(0)).alias("sister_units"), F.sum(F.when(during, 0).otherwise(sisters)).alias("_before")
    )
    compared = sums.select(
        "product_id",
        "start_date",
        "end_date",
        "l2_category_id",
        F.col("promo_units").alias("own_units"),
        (F.col("baseline_units") * F.col("promo_days")).alias("own_expected"),
        "sister_units",
        (F.col("_before") / F.col("_back") * length).alias("sister_expected"),
    )
    ratio = (F.col("own_units") + F.col("sister_units")) / (F.col("own_expected") + F.col("sister_expected"))
    return compared.withColumn("category_ratio", ratio)
