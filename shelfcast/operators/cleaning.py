"""Staging: validate and standardise the raw product master and order lines.

Also the data-quality side jobs around staging: the quarantine of dropped
lines, referential and value-rule checks, and optional imputations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import clean_text, gross_margin, margin_share
from shelfcast.sources.schemas import MONEY

PRODUCT_TEXT_COLUMNS = [
    "product_name",
    "unit",
    "product_type",
    "brand_name",
    "manufacturer_name",
    "l0_category",
    "l1_category",
    "l2_category",
]

CLEAN_PRODUCT_COLUMNS = [
    "product_id",
    *PRODUCT_TEXT_COLUMNS,
    "l0_category_id",
    "l1_category_id",
    "l2_category_id",
]


def clean_products(raw: DataFrame) -> DataFrame:
    """Drop rows without a product id, cast ids to int, trim and lower-case
    text; a missing brand or manufacturer becomes 'unknown' (a blank brand
    stays an empty string)."""
    text = []
    for c in PRODUCT_TEXT_COLUMNS:
        e = clean_text(c)
        if c in ("brand_name", "manufacturer_name"):
            e = F.coalesce(e, F.lit("unknown"))
        text.append(e.alias(c))
    return raw.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").cast("int").alias("product_id"),
        *text,
        F.col("l0_category_id").cast("int").alias("l0_category_id"),
        F.col("l1_category_id").cast("int").alias("l1_category_id"),
        F.col("l2_category_id").cast("int").alias("l2_category_id"),
    )


def kept_line_condition():
    """The staging filter: a date, a product, positive quantity, non-negative
    price and a non-negative (hence present) landing cost."""
    return (
        F.col("date_").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("procured_quantity") > 0)
        & (F.col("unit_selling_price") >= 0)
        & (F.col("total_weighted_landing_price") >= 0)
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Keep plausible order lines, rename and cast them, and add margins.

    Repeated export rows are kept as they are; zero prices and any discount
    pass. Money becomes decimal(14,4), rounded half away from zero.
    """
    return raw.where(kept_line_condition()).select(
        F.col("date_").alias("sale_date"),
        F.trim(F.col("city_name")).alias("city_name"),
        F.col("order_id"),
        F.col("cart_id"),
        F.col("dim_customer_key").alias("customer_key"),
        F.col("product_id").cast("int").alias("product_id"),
        F.col("procured_quantity").alias("quantity"),
        F.col("unit_selling_price").cast(MONEY).alias("selling_price"),
        F.col("total_discount_amount").cast(MONEY).alias("discount_amount"),
        F.col("total_weighted_landing_price").cast(MONEY).alias("landing_cost"),
        gross_margin("unit_selling_price", "total_weighted_landing_price").alias("gross_margin"),
        margin_share("unit_selling_price", "total_weighted_landing_price").alias("margin_pct"),
    )


def line_margins(raw: DataFrame) -> DataFrame:
    """Gross margin and margin share per distinct kept order line."""
    return (
        raw.where(kept_line_condition())
        .select(
            "id",
            gross_margin("unit_selling_price", "total_weighted_landing_price").alias("gross_margin"),
            margin_share("unit_selling_price", "total_weighted_landing_price").alias("margin_pct"),
        )
        .dropDuplicates(["id"])
    )


def rejected_sales_lines(raw: DataFrame) -> DataFrame:
    """The lines staging drops, each with the first rule it fails."""
    reason = (
        F.when(F.col("date_").isNull(), "missing_date")
        .when(F.col("product_id").isNull(), "missing_product")
        .when(~(F.col("procured_quantity") > 0), "non_positive_quantity")
        .when(F.col("unit_selling_price") < 0, "negative_price")
        .when(F.col("total_weighted_landing_price").isNull(), "missing_cost")
        .when(F.col("total_weighted_landing_price") < 0, "negative_cost")
    )
    return raw.where(~F.coalesce(kept_line_condition(), F.lit(False))).select(
        "id", "date_", "product_id", reason.alias("reason")
    )


def orphan_sales(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines naming a product id that the master lacks."""
    known = products.select("product_id").where(F.col("product_id").isNotNull())
    return (
        raw.where(F.col("product_id").isNotNull())
        .join(known, "product_id", "left_anti")
        .select("id", "product_id", "date_", F.col("procured_quantity").alias("quantity"))
        .dropDuplicates(["id"])
    )


def consistency_checks(raw: DataFrame) -> DataFrame:
    """Count raw lines breaking each value rule, in one pass."""
    q, p, d = (
        F.col("procured_quantity"),
        F.col("unit_selling_price"),
        F.col("total_discount_amount"),
    )
    rules = [
        ("quantity_non_negative", q.isNotNull(), q >= 0),
        ("price_non_negative", p.isNotNull(), p >= 0),
        ("discount_non_negative", d.isNotNull(), d >= 0),
        ("price_covers_discount", p.isNotNull() & d.isNotNull(), p >= d),
    ]
    aggs = []
    for name, present, ok in rules:
        aggs.append(F.count_if(present).alias(f"{name}__checked"))
        aggs.append(F.count_if(present & ~ok).alias(f"{name}__violations"))
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"{name}__checked").alias("checked"),
                F.col(f"{name}__violations").alias("violations"),
            )
            for name, _, _ in rules
        ]
    )
    return wide.select(F.inline(rows))


def _without_cost_only(lines: DataFrame) -> DataFrame:
    """Lines that staging would keep if they had a cost."""
    return lines.where(
        F.col("total_weighted_landing_price").isNull()
        & F.col("date_").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("procured_quantity") > 0)
        & (F.col("unit_selling_price") >= 0)
    )


def landing_cost_from_price(raw: DataFrame) -> DataFrame:
    """Estimate missing line costs as a share of the line's value.

    The share is the cost over the value of the product's kept lines; for a
    product without any, or with worthless ones, that of all products. Repeated
    lines count once.
    """
    lines = raw.dropDuplicates(["id"])
    cost, value = F.col("total_weighted_landing_price"), F.col("unit_selling_price") * F.col("procured_quantity")
    kept = lines.where(
        (cost >= 0) & F.col("date_").isNotNull() & (F.col("procured_quantity") > 0) & (F.col("unit_selling_price") >= 0)
    )
    sums = kept.where("product_id is not null").groupBy("product_id").agg(F.sum(cost).alias("_cost"), F.sum(value).alias("_value"))
    share = lambda c, v: F.try_divide(c.cast("double"), v.cast("double"))
    overall = sums.agg(share(F.sum("_cost"), F.sum("_value")).alias("_overall")).withColumn("_one", F.lit(1))
    own = sums.select("product_id", share(F.col("_cost"), F.col("_value")).alias("_own"))
    missing = _without_cost_only(lines).select("id", "product_id", value.cast("double").alias("_line"), F.lit(1).alias("_one"))
    # The overall share is one row.
    shares = missing.join(own, "product_id", "left").join(F.broadcast(overall), "_one").withColumn("cost_share", F.coalesce("_own", "_overall"))
    return shares.select("id", "product_id", "cost_share", (F.col("cost_share") * F.col("_line")).alias("estimated_landing_cost"))


def impute_landing_cost(raw: DataFrame) -> DataFrame:
    """Fill missing line costs from the product's mean line cost.

    Only lines that staging would drop for the missing cost alone are
    filled. Each distinct line counts once in the product mean.
    """
    lines = raw.dropDuplicates(["id"])
    cost = F.col("total_weighted_landing_price")
    means = (
        lines.where(cost.isNotNull() & (cost >= 0) & (F.col("procured_quantity") > 0))
        .groupBy("product_id")
        .agg(
            F.try_divide(F.sum(cost).cast("double"), F.count(cost).cast("double")).alias(
                "imputed_landing_cost"
            )
        )
    )
    missing = _without_cost_only(lines).select("id", "product_id")
    return missing.join(means, "product_id", "left").select(
        "id", "product_id", "imputed_landing_cost"
    )


def _mode(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Most frequent value per key group, ties to the smallest value."""
    counts = df.groupBy(*keys, value).count()
    w = Window.partitionBy(*keys).orderBy(F.desc("count"), F.asc(value)) if keys else None
    if keys:
        return (
            counts.withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1")
            .select(*keys, F.col(value).alias(alias))
        )
    return counts.agg(F.min_by(F.col(value), F.struct(-F.col("count"), F.col(value))).alias(alias))


def impute_brand_manufacturer(cleaned: DataFrame) -> DataFrame:
    """Replace 'unknown' brands by the most frequent known brand, and
    'unknown' manufacturers by the most frequent manufacturer of the same
    brand; an alternative to staging's 'unknown'."""
    known_brands = cleaned.where(~F.col("brand_name").isin("unknown", ""))
    top_brand = _mode(known_brands, [], "brand_name", "top_brand")
    known_makers = cleaned.where(
        (F.col("manufacturer_name") != "unknown") & (F.col("brand_name") != "unknown")
    )
    maker_by_brand = _mode(known_makers, ["brand_name"], "manufacturer_name", "brand_maker")
    # The single most frequent brand joins every row through a constant key.
    out = cleaned.select(
        "product_id", "brand_name", "manufacturer_name", F.lit(1).alias("_one")
    ).join(F.broadcast(top_brand.withColumn("_one", F.lit(1))), "_one", "left")
    out = out.join(maker_by_brand, "brand_name", "left")
    brand_missing = F.col("brand_name") == "unknown"
    maker_fill = (F.col("manufacturer_name") == "unknown") & ~brand_missing & F.col(
        "brand_maker"
    ).isNotNull()
    return out.select(
        "product_id",
        F.when(brand_missing & F.col("top_brand").isNotNull(), F.col("top_brand"))
        .otherwise(F.col("brand_name"))
        .alias("brand_name"),
        F.when(maker_fill, F.col("brand_maker")).otherwise(F.col("manufacturer_name")).alias(
            "manufacturer_name"
        ),
        (brand_missing & F.col("top_brand").isNotNull()).alias("brand_imputed"),
        maker_fill.alias("manufacturer_imputed"),
    )
