"""K-means over whole-number vectors with an incremental distance matrix.

Every vector is stored with its exact dot product with each centroid. When the
centroids move, only the components that really changed are multiplied again
and added to the stored products; distances and the nearest centroid follow
from them. All arithmetic is on 64-bit integers, so the result depends neither
on partitioning nor on the order of the rows.

Only centroids and sums per centroid reach the driver. Each round is written to
the shared folder, so a lost executor costs one round's tasks at most.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import shared_work_dir, table_path

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
# Squared distances of 64 components below this size fit 64 bits.
LARGEST = 1 << 27


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def usable(vector: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """Whether a vector has the right length and only finite numbers that are
    small enough for exact distances."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * scale) >= LARGEST)
    return F.coalesce((F.size(vector) == dimensions) & ~F.exists(vector, odd), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def moved(products: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The dot products after the centroids moved by ``change``: only its
    nonzero components are multiplied."""
    products = products.copy()
    for k, step in enumerate(change):
        parts = np.flatnonzero(step)
        if len(parts):
            products[:, k] += vectors[:, parts] @ step[parts]
    return products


def assigned(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """``state`` with its products brought up to date, and each vector's
    nearest centroid (the first of equally near ones) and squared distance."""
    clusters, dimensions = centroids.shape
    norms = (centroids**2).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), dimensions)
            held = batch.column(2)
            old = np.zeros((len(vectors), clusters), np.int64) if held.null_count else _matrix(held, clusters)
            products = moved(old, vectors, change)
            distances = (vectors**2).sum(axis=1)[:, None] + norms - 2 * products
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    _lists(products),
                    pa.array(nearest.astype(np.int32)),
                    pa.array(distances[np.arange(len(vectors)), nearest]),
                ],
                ["vec_id", "vector", "products", "cluster", "distance"],
            )

    columns = state.select("vec_id", "vector", "products")
    return columns.mapInArrow(update, "vec_id long, vector array<int>, products array<long>, cluster int, distance long")


def cluster_sums(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of vectors and sum of every component in each cluster. A batch
    of rows sends one row per cluster."""
    clusters, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            cluster = batch.column(0).to_numpy(zero_copy_only=False)
            np.add.at(sums[:, 0], cluster, 1)
            vectors = _matrix(batch.column(1), dimensions)
            for k in np.unique(cluster):
                sums[k, 1:] += vectors[cluster == k].sum(axis=0)
        kept = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), _lists(sums[kept])], ["cluster", "sums"])

    parts = state.select("cluster", "vector").mapInArrow(add, "cluster int, sums array<long>")
    total = parts.groupBy("cluster").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(dimensions + 1)]).alias("sums"))
    found = np.zeros((clusters, dimensions + 1), np.int64)
    for row in total.collect():
        found[row["cluster"]] = row["sums"]
    return found[:, 0], found[:, 1:]


class _Rounds:
    """The tables of the rounds below a folder of their own. A round's table is
    removed as soon as the next one is whole."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = posixpath.join(shared_work_dir(spark), "centroids", uuid.uuid4().hex)
        self.latest: str | None = None
        self.count = 0

    def store(self, df: DataFrame) -> DataFrame:
        path = posixpath.join(self.folder, str(self.count))
        df.write.parquet(path)
        if self.latest:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.latest)
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        self.latest, self.count = path, self.count + 1
        return self.spark.read.schema(df.schema).parquet(path)


def clustered(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, between whole
    numbers), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all), and ``centroid`` (the cluster's final components).

    The first centroids are the vectors whose hashed ids are smallest. Every
    round assigns each vector to the nearest centroid and moves each centroid
    to the floor of its vectors' mean; one without vectors stays. A last
    assignment follows.

    Vectors that are NULL, of another length, or with a component that is NULL,
    not finite or too large for exact distances are left out. Repeated rows
    count as often as they occur; rows without an id take part, but start a
    centroid only if others are too few. With fewer vectors than ``clusters``
    there are fewer centroids; without vectors the result is empty. Other
    columns are ignored.
    """
    stage = _Rounds(vectors.sparkSession)
    state = stage.store(
        vectors.where(usable(F.col("embedding"), dimensions, scale)).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            whole_numbers(F.col("embedding"), scale).alias("vector"),
            F.lit(None).cast("array<long>").alias("products"),
        )
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = state.select("vector", draw.alias("draw")).orderBy(F.asc_nulls_last("draw"), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>"
        return vectors.sparkSession.createDataFrame([], empty)

    change = centroids
    for _ in range(rounds):
        state = stage.store(assigned(state, centroids, change))
        counts, sums = cluster_sums(state, centroids)
        means = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        change, centroids = means - centroids, means
    state = stage.store(assigned(state, centroids, change).select("vec_id", "cluster", "distance"))

    within = {row["cluster"]: row["total"] for row in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertia = sum(within.values())
    rows = [(k, total, inertia, centroids[k].tolist()) for k, total in within.items()]
    summary = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    # One row per centroid, so it can always be sent to every task.
    return state.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with a checksum of its centroid."""
    found = clustered(spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding"))
    components = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.withColumn("centroid_sha256", F.sha2(components.cast("binary"), 256)).drop("centroid")
