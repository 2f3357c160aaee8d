"""Row and cell cleaning operators applied at ingest."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmark.functions.text import blank_to_null


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blanks_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn every ``''`` into null in ``cols`` (default: all text columns)."""
    targets = list(cols) if cols is not None else string_columns(df)
    if not targets:
        return df
    return df.withColumns({c: blank_to_null(c) for c in targets})


def select_by_position(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Keep columns by 1-based position, in the given order."""
    names = df.columns
    return df.select(*[names[i - 1] for i in positions])


def drop_by_position(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Remove columns by 1-based position."""
    drop = {i - 1 for i in positions}
    return df.select(*[c for i, c in enumerate(df.columns) if i not in drop])


def move_first(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Put ``first`` columns first, the rest in their current order."""
    rest = [c for c in df.columns if c not in set(first)]
    return df.select(*first, *rest)


def exclude_cohort(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Drop rows matching every ``column == value``; rows where the test is unknown go too."""
    cond: Column | None = None
    for col, value in conditions.items():
        term = F.col(col) == F.lit(value)
        cond = term if cond is None else cond & term
    return df.where(~cond) if cond is not None else df


def without_copies(df: DataFrame) -> DataFrame:
    """Distinct rows of a log with few copies.

    Rows are dealt out before they are compared, so that a task holds the rows of
    its share, and not those of its files as well.
    """
    return df.repartition(*df.columns).distinct()


def tag_quarantine(df: DataFrame, key: str, reason_col: str = "quarantine_reason") -> DataFrame:
    """Add ``reason_col``: why a row cannot be keyed (null or blank key), else null."""
    k = F.col(key)
    reason = F.when(k.isNull(), F.lit(f"null {key}")).when(k == F.lit(""), F.lit(f"blank {key}"))
    return df.withColumn(reason_col, reason)


@contextmanager
def open_writers(spark: SparkSession, files: int) -> Iterator[None]:
    """Let each task write up to ``files`` partitions side by side, for which it need not sort its rows first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_with_quarantine(df: DataFrame, path: str, reason_col: str = "quarantine_reason") -> DataFrame:
    """Write clean and quarantined rows in one pass, as ``part=clean`` and ``part=quarantine``; return the stored clean rows.

    One scan feeds both folders; every input row lands in exactly one of them.
    Both replace those of an earlier run, also where this run has no such rows.
    """
    parted = df.withColumn("part", F.when(F.col(reason_col).isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    with open_writers(df.sparkSession, 2):
        parted.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(path)
    stored = df.sparkSession.read.schema(parted.schema).parquet(path)
    return stored.where(F.col("part") == "clean").drop("part")
