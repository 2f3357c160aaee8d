"""Field effort and the reliability of its data: field trips, ranges of return rates,
and measurements that do not fit together."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmark.functions.text import blank_to_null, is_blank
from fieldmark.operators.clean import without_copies
from fieldmark.plans.registry.core import BAND
from fieldmark.plans.registry.follow_up import bird_years, readable, species_code


def field_trips(banding: DataFrame, max_gap: int = 3) -> DataFrame:
    """Runs of handling days at a colony at most ``max_gap`` days apart, with the people and birds handled.

    Runs are found on one row per colony and day; only then do the handlings
    take the first day of their run.
    """
    rows = without_copies(banding.where(F.col("handling_date").isNotNull() & ~is_blank("colony"))).select("colony", "handling_date", BAND, "bander")
    colony = Window.partitionBy("colony").orderBy("handling_date")
    gap = F.date_diff("handling_date", F.lag("handling_date").over(colony))
    days = rows.select("colony", "handling_date").distinct()
    starts = days.withColumn("start", F.when(F.coalesce(gap > max_gap, F.lit(True)), F.col("handling_date")))
    trips = starts.select("colony", "handling_date", F.last("start", ignorenulls=True).over(colony).alias("first_day"))
    return (
        rows.join(trips, ["colony", "handling_date"])
        .groupBy("colony", "first_day")
        .agg(
            F.max("handling_date").alias("last_day"),
            F.count_distinct("handling_date").alias("n_days"),
            F.count(F.lit(1)).alias("n_handlings"),
            F.count_distinct(F.when(readable(BAND), F.col(BAND))).alias("n_birds"),
            F.array_sort(F.collect_set(blank_to_null("bander"))).alias("banders"),
        )
    )


def _resampled_range(draws: int):
    def bounds(kinds: pd.DataFrame) -> pd.DataFrame:
        """The middle 95 % of return shares over ``draws`` resamples of one group's birds."""
        kinds = kinds.sort_values(["n", "r"])
        species, with_logger = kinds["species"].iloc[0], bool(kinds["with_logger"].iloc[0])
        n, r, birds = (kinds[c].to_numpy() for c in ("n", "r", "birds"))
        rng = np.random.default_rng(crc32(f"{species}:{with_logger}".encode()))
        drawn = rng.multinomial(birds.sum(), birds / birds.sum(), draws)
        low, high = np.quantile((drawn @ r) / (drawn @ n), [0.025, 0.975])
        total = int(birds @ n)
        row = (species, with_logger, int(birds.sum()), total, float(birds @ r) / total, float(low), float(high))
        return pd.DataFrame([row], columns=["species", "with_logger", "n_birds", "n_bird_years", "return_share", "low", "high"])

    return bounds


def return_rate_ranges(banding: DataFrame, tagging: DataFrame, draws: int = 10_000) -> DataFrame:
    """Per species, with and without a logger: the share of adults caught again later and its 95 % range.

    The range comes from resampling birds with all their years. Birds with
    equally many years and returns are alike, so resamples are drawn from the
    number of birds of each kind, of which there are at most a few hundred.
    """
    birds = bird_years(banding, tagging).groupBy("species", "with_logger", BAND).agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("r"))
    kinds = birds.groupBy("species", "with_logger", "n", "r").agg(F.count(F.lit(1)).alias("birds"))
    schema = "species string, with_logger boolean, n_birds bigint, n_bird_years bigint, return_share double, low double, high double"
    return kinds.groupBy("species", "with_logger").applyInPandas(_resampled_range(draws), schema)


def implausible_measurements(banding: DataFrame, cut: float = 3.717) -> DataFrame:
    """Handlings whose mass and wing length do not fit together for their species and age class.

    Both are taken as distances from the group's medians, in units that half of
    the group stays within, and how often they point the same way gives their
    correlation. None of these figures moves with a few wild values. Medians are
    merged from counts of values, so no task sorts a whole group.
    """
    group = ["species", "age_class"]
    rows = (
        without_copies(banding.where(F.col("mass_g").isNotNull() & F.col("wing_mm").isNotNull()))
        .select(blank_to_null(BAND).alias(BAND), species_code().alias("species"), blank_to_null("age_class").alias("age_class"), "handling_date", "mass_g", "wing_mm")
        .where("species is not null and age_class is not null")
    )
    middle = rows.groupBy(*group).agg(F.median("mass_g").alias("mass"), F.median("wing_mm").alias("wing"))
    x, y = F.col("mass_g") - F.col("mass"), F.col("wing_mm") - F.col("wing")
    rows = rows.join(F.broadcast(middle), group).withColumns({"x": x, "y": y})
    spread = rows.groupBy(*group).agg(
        F.median(F.abs("x")).alias("x_unit"), F.median(F.abs("y")).alias("y_unit"), F.avg(F.signum("x") * F.signum("y")).alias("q")
    )
    spread = spread.where("x_unit > 0 and y_unit > 0 and abs(q) < 1").withColumn("r", F.sin(F.col("q") * F.pi() / 2))
    a, b, r = F.col("x") / (1.4826 * F.col("x_unit")), F.col("y") / (1.4826 * F.col("y_unit")), F.col("r")
    distance = F.sqrt((a * a - 2 * r * a * b + b * b) / (1 - r * r))
    found = rows.join(F.broadcast(spread), group).withColumn("distance", distance).where(F.col("distance") > cut)
    return found.select(BAND, *group, "handling_date", "mass_g", "wing_mm", "distance")
