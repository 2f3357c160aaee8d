"""Wide/long reshaping and literal lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def wide_to_long(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name_col: str = "column",
    value_col: str = "value",
    position_col: str | None = None,
) -> DataFrame:
    """One row per id row and value column, nulls kept.

    With ``position_col`` the 1-based position of the column in ``values`` is
    returned instead of its name. Runs inside the scan stage (a generator), no
    shuffle.
    """
    if position_col is None:
        return df.unpivot(list(ids), list(values), name_col, value_col)
    cells = F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.col(v).alias("val")) for i, v in enumerate(values)])
    return df.select(*ids, F.inline(cells).alias("pos", "val")).withColumnsRenamed(
        {"pos": position_col, "val": value_col}
    )


def long_to_wide(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    names: Sequence[str],
) -> DataFrame:
    """One column per listed name (always all of them, in order), max value per key.

    A conditional aggregate instead of ``pivot``: one exchange and a fixed schema
    even when a name never occurs.
    """
    aggs = [F.max(F.when(F.col(name_col) == F.lit(n), F.col(value_col))).alias(n) for n in names]
    return df.groupBy(*keys).agg(*aggs)


def code_lookup(spark: SparkSession, groups: Mapping[str, Sequence[str]], code_col: str = "code", group_col: str = "group") -> DataFrame:
    """Flatten ``{group: [codes]}`` to a (code, group) DataFrame of literal rows."""
    rows = F.array(
        *[F.struct(F.lit(code).alias(code_col), F.lit(name).alias(group_col)) for name, codes in groups.items() for code in codes]
    )
    return spark.range(1).select(F.inline(rows))
