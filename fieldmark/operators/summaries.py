"""Table-level checks run as distributed jobs: value domains, profiles, copies,
and values keyed in at the wrong scale."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmark.operators.joins import with_key


def value_domains(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, column_name, value, n_rows) for every value of ``cols`` as stored.

    Values are compared as exact text; ``''`` and null are separate values.
    The unpivot runs in the scan stage and the count is partially aggregated
    before the shuffle.
    """
    cells = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "n_rows"
    )


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, position, column_name, data_type, n_rows, n_nulls) per column.

    One aggregate pass over the table; names and types come from the schema.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"__n{i}") for i, f in enumerate(fields)],
    )
    per_col = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__n{i}").alias("n_nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.col("__rows").alias("n_rows"), F.inline(per_col)).select(
        F.lit(table_name).alias("table_name"), "position", "column_name", "data_type", "n_rows", "n_nulls"
    )


def repeated_rows(df: DataFrame, table_name: str, ignore: Sequence[str] = ()) -> DataFrame:
    """(table_name, n_rows, n_distinct, n_repeated): rows equal in every column but ``ignore``.

    Few rows have copies, so they are dealt out before they are grouped: a task then
    holds the rows of its share, and not those of its files as well.
    """
    cols = [c for c in df.columns if c not in set(ignore)]
    groups = df.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def scale_slip_flags(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    factor: float = 10.0,
    accuracy: int = 10000,
    keep_missing: bool = False,
) -> DataFrame:
    """Rows with a non-null ``value``, flagged when it looks keyed in ``factor`` times too large.

    Each group (``group_cols``, null parts equal) gets an approximate median of
    ``value`` as its reference. A value is a slip when it lies closer, on a log
    scale, to ``factor`` times the reference than to the reference itself:
    ``value >= sqrt(factor) * reference``. Groups whose reference is not
    positive flag nothing.

    Adds ``reference``, ``ratio`` (value / reference), ``suggested``
    (value / factor) and ``slip``. The median is a mergeable sketch built
    per task before the shuffle, so a group holding a large share of all rows
    is reduced map-side. Groups are few (species, seasons), so their references
    are broadcast and the rows stay where they are.

    With ``keep_missing`` rows without a value stay too, never flagged, so
    other measurements of the same rows can be used alongside.
    """
    keyed = with_key(df, group_cols, "__grp")
    rows = keyed.where(F.col(value).isNotNull())
    ref = rows.groupBy("__grp").agg(F.percentile_approx(value, 0.5, accuracy).cast("double").alias("reference"))
    v, r = F.col(value), F.col("reference")
    return (
        (keyed if keep_missing else rows)
        .join(F.broadcast(ref), "__grp", "left")
        .drop("__grp")
        .withColumns(
            {
                "ratio": F.when(r > 0, v / r),
                "suggested": v / F.lit(float(factor)),
                "slip": F.coalesce((r > 0) & (v >= F.lit(math.sqrt(factor)) * r), F.lit(False)),
            }
        )
    )
