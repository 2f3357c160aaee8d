"""Join helpers for attaching per-key summaries.

Keys that may be null are carried as one struct column: Spark compares struct
keys field by field with nulls equal, so a single hash partitioning on the
struct serves grouping, windows and joins alike (no re-shuffle between them),
and null parts of a key match each other as in the source spreadsheets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_key(df: DataFrame, cols: Sequence[str], name: str = "key") -> DataFrame:
    """Add a struct key column over ``cols`` (null parts compare equal)."""
    return df.withColumn(name, F.struct(*[F.col(c) for c in cols]))


def unpack_key(df: DataFrame, cols: Sequence[str], name: str = "key") -> DataFrame:
    """Replace the struct key with its parts, first in the column list."""
    rest = [c for c in df.columns if c != name and c not in set(cols)]
    return df.select(*[F.col(f"{name}.{c}").alias(c) for c in cols], *rest)


def left_join_suffixed(left: DataFrame, right: DataFrame, on: Sequence[str], suffixes=("_x", "_y")) -> DataFrame:
    """Left join where clashing non-key columns get suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lx = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    ry = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lx.join(ry, list(on), "left")


def attach_summary(rows: DataFrame, summary: DataFrame, on: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left join a one-row-per-key summary; unmatched rows get nulls.

    With ``null_safe`` null keys match each other.
    """
    if not null_safe:
        return rows.join(summary, list(on), "left")
    cond = None
    s = summary.select(*[F.col(c).alias(f"__r_{c}") for c in on], *[c for c in summary.columns if c not in on])
    for c in on:
        t = rows[c].eqNullSafe(s[f"__r_{c}"])
        cond = t if cond is None else cond & t
    return rows.join(s, cond, "left").drop(*[f"__r_{c}" for c in on])
