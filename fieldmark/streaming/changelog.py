"""Append-only changelog tables keyed by micro-batch id, and their compaction.

A changelog folder holds one ``batch_id=N`` folder per micro-batch. Readers
take, per key, the rows of its latest batch. A compaction writes exactly those
rows up to some batch into ``<folder>_compacted/upto=N``; readers then start
from the newest complete compaction and read only the batches after it, so
reading stays proportional to the live table rather than to the stream's age.
Nothing is deleted: batch folders a compaction covers can be retired by the
operator's retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_changes(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows; a replay of the batch overwrites the same folder."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _compactions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids ``N`` of the complete compactions of ``path`` (a folder listing, not data)."""
    root = compacted_path(path)
    if not _exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[len("upto="):]))
    return done


def compacted_path(path: str) -> str:
    return f"{path.rstrip('/')}_compacted"


def read_changes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stored batches with a ``batch_id`` column (empty when nothing was written yet):
    the newest complete compaction, if any, and every batch after it."""
    full = StructType(list(schema.fields)).add("batch_id", "long")
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    batches = spark.read.schema(full).parquet(path)
    done = _compactions(spark, path)
    if not done:
        return batches
    upto = max(done)
    base = spark.read.schema(full).parquet(f"{compacted_path(path)}/upto={upto}")
    return base.unionByName(batches.where(F.col("batch_id") > upto))


def latest_batch_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key (null parts equal), the rows written by its latest batch, with ``batch_id``."""
    key = F.struct(*[F.col(k) for k in keys])
    latest = changes.groupBy(key.alias("__k")).agg(F.max("batch_id").alias("batch_id"))
    return changes.withColumn("__k", key).join(latest, ["__k", "batch_id"], "inner").drop("__k")


def compact_changes(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], upto: int | None = None) -> int | None:
    """Write the rows of each key's latest batch up to ``upto`` (default: the newest
    stored batch) as a compaction of ``path``; returns the batch id covered.

    Safe to repeat and to run while the stream writes later batches: readers
    use a compaction only once it is complete, and batches after ``upto`` are
    read from their own folders.
    """
    changes = read_changes(spark, path, schema)
    if upto is None:
        upto = changes.agg(F.max("batch_id")).first()[0]
        if upto is None:
            return None
    done = _compactions(spark, path)
    if done and upto <= max(done):
        return max(done)
    rows = latest_batch_rows(changes.where(F.col("batch_id") <= upto), keys)
    rows.select(*[f.name for f in schema.fields], "batch_id").write.mode("overwrite").parquet(f"{compacted_path(path)}/upto={upto}")
    return upto


def latest_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key (keys compare null-safe); one aggregate, combined map-side."""
    values = [c for c in changes.columns if c not in set(keys) and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in values]), "batch_id").alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
