"""The yearly report: birds, loggers, nests, hatching and fledging weights of each season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmark.config import LABEL_UNSUCCESSFUL, NestSheetLayout
from fieldmark.operators.summaries import union_all
from fieldmark.plans.nests.sheets import NEST_KEY
from fieldmark.plans.registry.core import BAND, is_open
from fieldmark.plans.registry.follow_up import readable

COUNTS = [
    "birds_handled",
    "birds_new",
    "loggers_deployed",
    "loggers_open",
    "nests_monitored",
    "nests_with_chicks",
    "nests_unsuccessful",
    "nests_weighed",
    "nests_fledge_weight",
]


def season_report(banding: DataFrame, tagging: DataFrame, classified: DataFrame, fledge: DataFrame) -> DataFrame:
    """One row per season found in any of the four: counts are 0 and the mean hatch day null without data.

    ``classified`` is the nest outcome table and ``fledge`` the fledging-weight
    summary. A nest listed under two types counts once. Each log is reduced to
    its seasons before the rows meet.
    """
    handled = banding.select("year", F.when(readable(BAND), F.col(BAND)).alias(BAND)).where("year IS NOT NULL").distinct()
    birds = handled.groupBy("year").agg(F.count(BAND).alias("birds_handled"))
    new = handled.where(F.col(BAND).isNotNull()).groupBy(BAND).agg(F.min("year").alias("year")).groupBy("year").agg(F.count(F.lit(1)).alias("birds_new"))
    loggers = tagging.distinct().groupBy("year").agg(F.count(F.lit(1)).alias("loggers_deployed"), F.count_if(is_open()).alias("loggers_open"))
    nests = (
        classified.groupBy(*NEST_KEY)
        .agg(
            F.max("c_first").alias("c_first"),
            F.max("hatch_date").alias("hatch_date"),
            F.bool_or(F.col("nest_success_class") == LABEL_UNSUCCESSFUL).alias("unsuccessful"),
        )
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("nests_monitored"),
            F.count("c_first").alias("nests_with_chicks"),
            F.count_if("unsuccessful").alias("nests_unsuccessful"),
            F.avg("hatch_date").alias("mean_hatch_date"),
        )
    )
    weighed = (
        fledge.where(F.col("species") == NestSheetLayout().species)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("nests_weighed"), F.count_if("ever_fledged_weight").alias("nests_fledge_weight"))
    )
    parts = [birds, new, loggers, nests, weighed]
    columns = [*COUNTS[:7], "mean_hatch_date", *COUNTS[7:]]
    padded = [p.select("year", *[F.col(c) if c in p.columns else F.lit(None).cast("double" if c == "mean_hatch_date" else "long").alias(c) for c in columns]) for p in parts]
    total = lambda c: F.max(c).alias(c) if c == "mean_hatch_date" else F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return union_all(padded).where("year IS NOT NULL").groupBy("year").agg(*[total(c) for c in columns])
