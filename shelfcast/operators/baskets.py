"""What customers put into the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_products(sales: DataFrame) -> DataFrame:
    """Each product of each order once, however many lines it has there."""
    return sales.select("order_id", "product_id").distinct()


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by
    chance (``lift`` above 1).

    Pairs are counted in each task before they are shuffled. ``baskets`` is read
    several times, so store it first.
    """
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = baskets.agg(F.countDistinct("order_id").alias("_total"))
    side = lambda name: baskets.select("order_id", F.col("product_id").alias(f"product_{name}"))
    counts = lambda name: orders.select(F.col("product_id").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}"))
    pairs = (
        side("a")
        .join(side("b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    real = lambda name: F.col(name).cast("double")
    lift = real("orders_together") * real("_total") / (real("orders_a") * real("orders_b"))
    return (
        pairs.join(counts("a"), "product_a")
        .join(counts("b"), "product_b")
        .crossJoin(F.broadcast(total))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
