"""Logger deployments over time: loggers recorded on two birds at once, mass changes
while carrying one, and how long loggers stay out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmark.functions.text import blank_to_null, is_blank
from fieldmark.plans.registry.core import BAND, is_open
from fieldmark.plans.registry.follow_up import readable

LOST = "L"


def logger_overlaps(tagging: DataFrame) -> DataFrame:
    """Pairs of deployments that have one logger on two birds at once.

    A deployment without a return never ends; one that ends before it starts is
    ignored, and handing a logger on within a day is no overlap. Each deployment
    enters every year that it lasts into, and meets those that start in that
    year, so the deployments of a logger are not all compared with each other.
    """
    ends = F.coalesce("retrieve_date", F.lit("9999-12-31").cast("date"))
    deployed = (
        tagging.where(~is_blank("tag_id") & ~is_blank("band") & F.col("deploy_date").isNotNull())
        .select("tag_id", "band", "deploy_date", "retrieve_date")
        .distinct()
        .where(ends >= F.col("deploy_date"))
        .withColumn("ends", ends)
    )
    last = tagging.select(F.max(F.year("deploy_date"))).scalar()
    years = F.sequence(F.year("deploy_date"), F.least(F.year("ends"), last))
    earlier = deployed.select("tag_id", F.struct("deploy_date", "band", "retrieve_date", "ends").alias("a"), F.explode(years).alias("year"))
    later = deployed.select("tag_id", F.struct("deploy_date", "band", "retrieve_date", "ends").alias("b"), F.year("deploy_date").alias("year"))
    in_order = F.struct("a.deploy_date", "a.band") < F.struct("b.deploy_date", "b.band")
    both = (F.col("a.deploy_date") < F.col("b.ends")) & (F.col("b.deploy_date") < F.col("a.ends"))
    return (
        earlier.join(later, ["tag_id", "year"])
        .where((F.col("a.band") != F.col("b.band")) & in_order & both)
        .select(
            "tag_id",
            F.col("a.band").alias(BAND),
            "a.deploy_date",
            "a.retrieve_date",
            F.col("b.band").alias("other_band"),
            F.col("b.deploy_date").alias("other_deploy"),
            F.col("b.retrieve_date").alias("other_retrieve"),
            F.date_diff(F.least("a.retrieve_date", "b.retrieve_date"), F.col("b.deploy_date")).alias("overlap_days"),
        )
    )


def logger_mass_change(tagging: DataFrame, banding: DataFrame) -> DataFrame:
    """Per deployment: the bird's mass when last weighed up to that day and when first weighed after it.

    Weighing days and deployments of a bird are put in one order, in which each
    deployment looks back to the last weighing and ahead to the next. The mass of
    a day is the mean of its distinct values.
    """
    weighed = (
        banding.where(readable(BAND) & F.col("handling_date").isNotNull() & F.col("mass_g").isNotNull())
        .select(BAND, F.col("handling_date").alias("day"), "mass_g")
        .distinct()
        .groupBy(BAND, "day")
        .agg(F.avg("mass_g").alias("mass"))
        .select(BAND, "day", F.struct("day", "mass").alias("weighing"), F.lit(None).cast("string").alias("tag_id"))
    )
    deployed = (
        tagging.where(readable("band") & F.col("deploy_date").isNotNull())
        .select(F.col("band").alias(BAND), F.col("deploy_date").alias("day"), blank_to_null("tag_id").alias("tag_id"))
        .distinct()
        .select(BAND, "day", F.lit(None).cast("struct<day: date, mass: double>").alias("weighing"), "tag_id")
    )
    is_deployment = F.col("weighing").isNull()
    bird, so_far = Window.partitionBy(BAND), (Window.unboundedPreceding, 0)
    nearest = lambda *order: F.last("weighing", ignorenulls=True).over(bird.orderBy(*order).rowsBetween(*so_far))
    found = weighed.union(deployed).select(
        BAND,
        "tag_id",
        F.col("day").alias("deploy_date"),
        is_deployment.alias("deployed"),
        nearest(F.asc("day"), is_deployment).alias("before"),
        nearest(F.desc("day"), ~is_deployment).alias("after"),
    )
    return found.where("deployed").select(
        BAND,
        "tag_id",
        "deploy_date",
        F.col("before.day").alias("day_before"),
        F.col("before.mass").alias("mass_before"),
        F.col("after.day").alias("day_after"),
        F.col("after.mass").alias("mass_after"),
        (F.col("after.mass") - F.col("before.mass")).alias("mass_change"),
    )


def logger_return_curve(tagging: DataFrame) -> DataFrame:
    """Per model and number of days after which a logger came back: the share of loggers still out (Kaplan-Meier).

    Loggers that are still out or lost count until the log's last day, so that
    recent deployments do not lower the curve. Deployments are counted by model
    and days first; what is summed in order has one row for each such pair.
    """
    last = tagging.select(F.greatest(F.max("deploy_date"), F.max("retrieve_date"))).scalar()
    out = is_open() | (F.col("time_local_retrieve") == LOST)
    by_days = (
        tagging.where("deploy_date is not null")
        .distinct()
        .select("tag_model", out.alias("out"), F.date_diff(F.when(out, last).otherwise(F.col("retrieve_date")), "deploy_date").alias("days"))
        .where("days >= 0")
        .groupBy("tag_model", "days")
        .agg(F.count_if(~F.col("out")).alias("n_returned"), F.count(F.lit(1)).alias("n"))
    )
    model = Window.partitionBy("tag_model")
    at_risk = F.sum("n").over(model.orderBy(F.desc("days")))
    still_out = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(model.orderBy("days"))
    curve = by_days.withColumn("n_at_risk", at_risk).where("n_returned > 0")
    return curve.select("tag_model", "days", "n_returned", "n_at_risk", still_out.alias("share_out"))
