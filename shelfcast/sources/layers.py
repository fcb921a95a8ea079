"""Writers and readers for layer tables, reports and stored models.

A layer table is a folder below a root folder. Every write (a full refresh)
stores a new version in a folder of its own and switches the table to it last,
so a write that is interrupted leaves the version before it in use, and readers
of that version aren't disturbed. Old versions stay until whoever runs the jobs
removes them. Reports are CSV folders with a header row.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import shared_work_dir


def run_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables, models and checkpoints derived from one
    raw-data folder, below the session's shared checkpoint folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return posixpath.join(shared_work_dir(spark), "shelfcast", tag)


def table_location(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), name)


def _folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(location: str) -> str:
    """A folder for the next version of what is kept at ``location``."""
    return posixpath.join(location.rstrip("/"), f"v-{uuid.uuid4().hex}")


def _switches(spark: SparkSession, location: str) -> list[str]:
    """Names like ``00000003.v-...``, one for each time a version was published."""
    path, fs = _folder(spark, posixpath.join(location.rstrip("/"), "_current"))
    return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []


def publish(spark: SparkSession, version: str) -> None:
    """Put a version into use once it is whole. The switch is one new empty
    file, which a file system creates or doesn't."""
    location, name = posixpath.split(version)
    number = int((_switches(spark, location) or ["0."])[-1].split(".")[0]) + 1
    path, fs = _folder(spark, posixpath.join(location, "_current", f"{number:08d}.{name}"))
    fs.create(path, False).close()


def current_version(spark: SparkSession, location: str) -> str | None:
    """The folder of the version in use; None if none was published."""
    switches = _switches(spark, location)
    return posixpath.join(location.rstrip("/"), switches[-1].split(".", 1)[1]) if switches else None


def write_table(df: DataFrame, root: str, name: str, sort_within: list[str] | None = None) -> str:
    """Replace table ``name`` below ``root`` with ``df``, which may read the
    table itself.

    ``sort_within`` sorts rows inside each file so later readers prune row
    groups by their min/max statistics (for example by product and date).
    """
    version = new_version(table_location(root, name))
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.parquet(version)
    publish(df.sparkSession, version)
    return version


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    return current_version(spark, table_location(root, name)) is not None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = current_version(spark, table_location(root, name))
    if version is None:
        raise FileNotFoundError(f"table {name} was never written below {root}")
    return spark.read.parquet(version)


def write_csv_report(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Write a small report as one CSV file with a header row."""
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    done, fs = _folder(spark, posixpath.join(path, "_SUCCESS"))
    return fs.exists(done)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files below ``paths`` (name, size, modification
    time), read from file-system metadata only; it changes when an input is
    rewritten."""
    entries = []
    for p in paths:
        jpath, fs = _folder(spark, p)
        if not fs.exists(jpath):
            entries.append(f"{p}:missing")
            continue
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Store a one-line marker file next to stored results."""
    spark.createDataFrame([(text,)], "marker string").coalesce(1).write.mode("overwrite").parquet(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not table_exists(spark, path):
        return None
    rows = spark.read.parquet(path).collect()
    return rows[0]["marker"] if rows else None
