"""Changes between two downloads of the registry logs, and restored ring numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmark.functions.text import blank_to_null, trim_whitespace
from fieldmark.plans.registry.core import BAND, CORE_COLUMNS, join_on_band


def registry_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Birds added, removed or changed between two core bird tables, and the columns that differ.

    A bird is the set of its distinct rows, and a column the set of its values for
    the bird, null included. Rows are compared as counts per value, so a bird with
    many rows is never gathered in one place. Only birds in both tables whose rows
    differ are compared column by column.
    """
    was, now = F.lit(True).alias("was"), F.lit(True).alias("now")
    both = earlier.select(*CORE_COLUMNS, was).unionByName(later.select(*CORE_COLUMNS, now), allowMissingColumns=True)
    seen = [F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("was", "now")]
    differs = F.col("was") != F.col("now")
    rows = both.where(F.col(BAND).isNotNull()).groupBy(*CORE_COLUMNS).agg(*seen)
    birds = rows.groupBy(BAND).agg(*seen, F.bool_or(differs).alias("row_differs")).where("row_differs")
    one_sided = birds.where(differs).select(
        BAND, F.when(F.col("was"), "removed").otherwise("added").alias("change"), F.array().cast("array<string>").alias("changed_columns")
    )

    columns = sorted(c for c in CORE_COLUMNS if c != BAND)
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns])
    # Each task holds the rings of its changed birds in memory, so that the wider rows need not be sorted.
    changed = birds.where(~differs).select(BAND).hint("shuffle_hash")
    values = join_on_band(rows, changed, null_safe=False).select(BAND, "was", "now", F.inline(cells)).groupBy(BAND, "name", "value").agg(*seen)
    changed_columns = F.array_compact(F.array(*[F.when(F.bool_or(differs & (F.col("name") == c)), c) for c in columns]))
    return one_sided.union(values.groupBy(BAND).agg(F.lit("changed").alias("change"), changed_columns.alias("changed_columns")))


def repaired_ring(ring: str) -> Column:
    """The stored ring without outer white space; if that is blank, prefix and suffix joined, where both are filled."""
    filled = lambda c: blank_to_null(trim_whitespace(c))
    return F.coalesce(filled(ring), F.concat(filled("prefix"), F.lit("-"), filled("suffix")))


def with_repaired_ring(log: DataFrame, ring: str = BAND) -> DataFrame:
    """The log with repaired rings, the ring as written in ``stored_band``, and a ``quarantine_reason`` where none is left."""
    return log.withColumns(
        {
            "stored_band": F.col(ring),
            ring: repaired_ring(ring),
            "quarantine_reason": F.when(repaired_ring(ring).isNull(), F.lit("no ring, and prefix or suffix missing")),
        }
    )


def ring_repairs(repaired: dict[str, DataFrame], banding: DataFrame) -> DataFrame:
    """Per log and altered ring: rows repaired, and whether the banding log knows the repaired ring.

    ``repaired`` maps log names to (stored_band, repaired_band) rows.
    """
    altered = None
    for name, log in repaired.items():
        rows = log.where(~F.col("repaired_band").eqNullSafe(F.col("stored_band"))).select(
            F.lit(name).alias("table_name"), "stored_band", "repaired_band"
        )
        altered = rows if altered is None else altered.union(rows)
    counted = altered.groupBy(*altered.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    known = banding.select(F.col(BAND).alias("repaired_band")).distinct().withColumn("known", F.lit(True))
    return counted.join(known, "repaired_band", "left").select(
        "table_name", "stored_band", "repaired_band", "n_rows", F.coalesce("known", F.lit(False)).alias("in_banding")
    )
