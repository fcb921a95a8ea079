"""Answers to the lookup request log, for a batch of requests or a stream.

A request names a route and a product (or, for elasticity, a category). The
answer comes from product- or category-keyed lookup tables built from the
current tables and stored models: forecasts, segments, category
elasticities and the inputs of the reorder policy. Requests are joined to
those tables (stream-static joins when the requests are a stream) and the
route picks the answer columns.

In the streaming job repeated log rows are dropped by request id in the
checkpointed state store, so a repeat that arrives in a later micro-batch or
after a restart is still recognised, in whatever order the log is written.
The state is sharded by request id across the shuffle partitions and kept on
disk by RocksDB, so the log may outgrow the executors' memory. A caller that knows the
log is close to time order can pass ``late_limit`` to bound the state with a
watermark instead; requests later than that limit are then dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators import policy
from shelfcast.sources.schemas import API_REQUESTS

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ANSWER_COLUMNS = [
    "request_id",
    "route",
    "product_id",
    "category_id",
    "upcoming_discount",
    "status",
    "prediction_date",
    "reorder_qty",
    "safety_stock",
    "demand_q10",
    "demand_q50",
    "demand_q90",
    "interval_width",
    "adjusted_demand",
    "price_elasticity",
    "abc_xyz",
    "urgency",
    "abc_class",
    "xyz_class",
    "abc_xyz_class",
    "demand_cov",
    "elasticity",
]


@dataclass
class Lookups:
    """Lookup tables the answers are read from.

    ``forecasts``: product_id, demand_q10, demand_q50, demand_q90,
    interval_width (rounded as reported). ``segments``: product_id,
    abc_class, xyz_class, abc_xyz_class, demand_cov. ``elasticities``:
    category_id, elasticity. ``advice``: product_id, prediction_date, q10,
    q50, q90, elasticity (NULL when the category has none), abc_xyz.
    """

    forecasts: DataFrame
    segments: DataFrame
    elasticities: DataFrame
    advice: DataFrame


def answer(requests: DataFrame, lk: Lookups) -> DataFrame:
    """One answer row per request row, with the columns of its route."""
    r = requests.select(
        "request_id",
        "route",
        "product_id",
        "category_id",
        F.coalesce(F.col("upcoming_discount"), F.lit(False)).alias("_flag"),
    )
    fc = lk.forecasts.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.lit(True).alias("_has_fc"),
        F.col("demand_q10").alias("_fc_q10"),
        F.col("demand_q50").alias("_fc_q50"),
        F.col("demand_q90").alias("_fc_q90"),
        F.col("interval_width").alias("_fc_width"),
    )
    seg = lk.segments.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.lit(True).alias("_has_seg"),
        F.col("abc_class").alias("_abc"),
        F.col("xyz_class").alias("_xyz"),
        F.col("abc_xyz_class").alias("_abcxyz"),
        F.col("demand_cov").alias("_cov"),
    )
    el = lk.elasticities.select(
        F.col("category_id"),
        F.lit(True).alias("_has_el"),
        F.col("elasticity").alias("_el"),
    )
    adv = lk.advice.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.lit(True).alias("_has_adv"),
        "prediction_date",
        "q10",
        "q50",
        "q90",
        "elasticity",
        "abc_xyz",
    )
    j = (
        r.join(fc, "product_id", "left")
        .join(seg, "product_id", "left")
        .join(adv, "product_id", "left")
        .join(el, "category_id", "left")
    )
    j = policy.apply_policy(j.withColumn("upcoming_discount", F.col("_flag")))
    route = F.col("route")
    rec, fcr, sgr, elr = (route == x for x in ("recommendation", "forecast", "segment", "elasticity"))
    rec_ok = rec & F.col("_has_adv").isNotNull() & F.col("elasticity").isNotNull()
    status = (
        F.when(rec & F.col("_has_adv").isNull(), "not_found")
        .when(rec & F.col("elasticity").isNull(), "no_elasticity")
        .when(rec, "ok")
        .when(fcr, F.when(F.col("_has_fc").isNotNull(), "ok").otherwise("not_found"))
        .when(sgr, F.when(F.col("_has_seg").isNotNull(), "ok").otherwise("not_found"))
        .when(elr, F.when(F.col("_has_el").isNotNull(), "ok").otherwise("not_found"))
    )
    fc_ok = fcr & F.col("_has_fc").isNotNull()
    seg_ok = sgr & F.col("_has_seg").isNotNull()
    el_ok = elr & F.col("_has_el").isNotNull()

    def on(cond, value):
        return F.when(cond, value)

    return j.select(
        "request_id",
        "route",
        F.when(~elr, F.col("product_id")).alias("product_id"),
        on(elr, F.col("category_id")).alias("category_id"),
        on(rec, F.col("upcoming_discount")).alias("upcoming_discount"),
        status.alias("status"),
        on(rec_ok, F.col("prediction_date")).alias("prediction_date"),
        on(rec_ok, F.col("reorder_qty")).alias("reorder_qty"),
        on(rec_ok, F.ceil("safety_stock").cast("bigint")).alias("safety_stock"),
        F.when(rec_ok, F.round("q10", 2)).when(fc_ok, F.col("_fc_q10")).alias("demand_q10"),
        F.when(rec_ok, F.round("q50", 2)).when(fc_ok, F.col("_fc_q50")).alias("demand_q50"),
        F.when(rec_ok, F.round("q90", 2)).when(fc_ok, F.col("_fc_q90")).alias("demand_q90"),
        on(fc_ok, F.col("_fc_width")).alias("interval_width"),
        on(rec_ok, F.round("adjusted_demand", 2)).alias("adjusted_demand"),
        on(rec_ok, F.col("elasticity")).alias("price_elasticity"),
        on(rec_ok, F.col("abc_xyz")).alias("abc_xyz"),
        on(rec_ok, F.col("urgency")).alias("urgency"),
        on(seg_ok, F.col("_abc")).alias("abc_class"),
        on(seg_ok, F.col("_xyz")).alias("xyz_class"),
        on(seg_ok, F.col("_abcxyz")).alias("abc_xyz_class"),
        on(seg_ok, F.col("_cov")).alias("demand_cov"),
        on(el_ok, F.col("_el")).alias("elasticity"),
    )


def read_request_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(API_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def start_request_answers(
    spark: SparkSession,
    source_dir: str,
    lookups: Lookups,
    sink_dir: str,
    checkpoint_dir: str,
    late_limit: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer each request id of the streamed log once, appending answers
    to the Parquet table ``sink_dir`` (exactly once through the file sink's
    commit log and the checkpoint)."""
    stream = read_request_stream(spark, source_dir, files_per_batch)
    if late_limit:
        requests = stream.withWatermark("requested_at", late_limit).dropDuplicatesWithinWatermark(
            ["request_id"]
        )
    else:
        requests = stream.dropDuplicates(["request_id"])
    writer = (
        answer(requests, lookups)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query takes its state store from the session as it starts, or from its
    # checkpoint if it was started before.
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, before)
