"""Milestones of irregular time series: first/last times, threshold crossings and
first events after an anchor event.

These work on any (entity, time, code/value) table. They aggregate before they
shuffle, so an entity holding a large share of all rows is reduced map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_time_where(cond: Column, time) -> Column:
    """Earliest time among rows where ``cond`` holds, else null (aggregate)."""
    return F.min(F.when(cond, _col(time)))


def last_time_where(cond: Column, time) -> Column:
    """Latest time among rows where ``cond`` holds, else null (aggregate)."""
    return F.max(F.when(cond, _col(time)))


def any_match(cond: Column) -> Column:
    """True if some row satisfies ``cond``; false (never null) otherwise (aggregate)."""
    return F.coalesce(F.bool_or(cond), F.lit(False))


def inclusive_span(first, last) -> Column:
    """Days from ``first`` to ``last`` counting both ends; gaps count."""
    return _col(last) - _col(first) + F.lit(1)


def crossing_days(df: DataFrame, keys: Sequence[str], day, value: str, order: str, threshold: float, unique: bool = True) -> DataFrame:
    """Per (key, day): whether a value reached ``threshold``, the value of the
    day's first row by ``order``, and the day's peak; rows with a null value are
    ignored. Where ``order`` may repeat, ``unique=False`` takes the least value of
    its first rows, which needs a sort. Every column is a mergeable aggregate, so the same state can be
    kept by a streaming aggregation. At most one row per calendar day of a key.
    """
    v = F.col(value)
    return (
        df.where(v.isNotNull())
        .select(*keys, _col(day).alias("__day"), v.alias("__v"), F.col(order).alias("__o"))
        .groupBy(*keys, "__day")
        .agg(
            F.bool_or(F.col("__v") >= F.lit(threshold)).alias("__hit"),
            F.min_by("__v", F.col("__o") if unique else F.struct("__o", "__v")).alias("__first"),
            F.max("__v").alias("__max"),
        )
    )


def crossing_summary(
    per_day: DataFrame,
    keys: Sequence[str],
    reached: str = "reached",
    first_day: str = "first_day",
    value_at: str = "value_at_crossing",
    peak: str = "max_value",
) -> DataFrame:
    """Per key from :func:`crossing_days` rows: reached flag, first crossing day,
    the value on that day and the peak. A crossing on an unknown day makes the
    day and the value unknown.

    Every buffer is fixed-width (the value at the crossing is ``min_by`` over
    crossing days, each day one row), so this runs as a hash aggregate.
    """
    hit = F.col("__hit")
    hit_day = F.when(hit & F.col("__day").isNotNull(), F.col("__day"))
    per_key = per_day.groupBy(*keys).agg(
        F.bool_or(hit).alias(reached),
        F.bool_or(hit & F.col("__day").isNull()).alias("__undated"),
        F.min(hit_day).alias("__fd"),
        F.min_by("__first", hit_day).alias("__fv"),
        F.max("__max").alias(peak),
    )
    known = ~F.col("__undated")
    return per_key.select(
        *keys,
        reached,
        F.when(known, F.col("__fd")).alias(first_day),
        F.when(known, F.col("__fv")).alias(value_at),
        peak,
    )


def first_crossing(
    df: DataFrame,
    keys: Sequence[str],
    day,
    value: str,
    order: str,
    threshold: float,
    reached: str = "reached",
    first_day: str = "first_day",
    value_at: str = "value_at_crossing",
    peak: str = "max_value",
    unique: bool = True,
) -> DataFrame:
    """Per key: whether ``value`` ever reached ``threshold`` (>=), the first day it
    did, the value then, and the peak.

    The value on the crossing day is that of the day's row with the smallest
    ``order`` (see :func:`crossing_days` for ties), which may lie under the threshold. A qualifying row with an
    unknown day makes the day and the value unknown. Rows with a null value are
    ignored; keys with no value give no row.

    Two aggregation levels: per (key, day) first, which is at most one row per
    calendar day of a key and combines map-side, then per key.
    """
    return crossing_summary(crossing_days(df, keys, day, value, order, threshold, unique), keys, reached, first_day, value_at, peak)


def attach_anchor(df: DataFrame, entity: Sequence[str], time, anchor_cond: Column, anchor: str = "anchor") -> DataFrame:
    """Add ``anchor``: the entity's latest time among rows where ``anchor_cond`` holds.

    The anchors are one row per entity, aggregated map-side and joined back on a
    struct key (null parts match). Adaptive execution broadcasts them when they
    are small at run time and splits a hot entity's rows otherwise.
    """
    t = _col(time)
    key = F.struct(*[F.col(c) for c in entity])
    anchors = (
        df.where(anchor_cond & t.isNotNull())
        .select(key.alias("__akey"), t.alias("__t"))
        .groupBy("__akey")
        .agg(F.max("__t").alias(anchor))
    )
    return df.withColumn("__akey", key).join(anchors, "__akey", "left").drop("__akey")


def first_after(time, anchor: str = "anchor", cond: Column | None = None) -> Column:
    """Earliest time strictly after the anchor among rows where ``cond`` holds (aggregate)."""
    t = _col(time)
    c = t > F.col(anchor)
    if cond is not None:
        c = c & cond
    return F.min(F.when(c, t))
