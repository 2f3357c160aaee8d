"""Per nest-season milestones, hatch estimate, intervals, age bounds and plumage spans.

Plan: observations are first reduced to one row per nest and day of year with a
flag per code set (aggregated map-side, so a nest or a null key with many
repeated lines is combined before it moves; a season has at most 366 days).
The nest's last chick day is then a window over those day rows, and every
milestone is one aggregate on the same partitioning: one exchange for the
window and the aggregate together. The nest key is a struct, so null parts of
a key match each other without a separate null-safe join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmark.config import FeatherCodes, StageCodes
from fieldmark.operators.joins import unpack_key
from fieldmark.operators.reshape import long_to_wide
from fieldmark.operators.timeline import first_time_where, inclusive_span, last_time_where
from fieldmark.functions.logic import code_group
from fieldmark.plans.nests.sheets import NEST_KEY, nest_unique
from fieldmark.plans.nests.weights import FLEDGE_COLUMNS, WEIGHT_KEY

MILESTONE_COLUMNS = [
    "e_last",
    "c_first",
    "c_last",
    "ep_date",
    "death_date",
    "last_check",
    "n_first",
    "n_last",
    "n_after_chick",
    "u_after_chick",
]
HATCH_COLUMNS = ["hatch_interval", "hatch_date"]
INTERVAL_COLUMNS = ["f_interval_n", "f_interval_u"]
AGE_COLUMNS = ["c_min_age", "c_max_age"]
FEATHER_COLUMNS = ["down", "featheremerge", "feathered"]
SUMMARY_ID_COLUMNS = ["nest_unique", "species", "chamber", "nest_id", "plot", "nest_type", "year"]
SUMMARY_COLUMNS = [
    *SUMMARY_ID_COLUMNS,
    *MILESTONE_COLUMNS,
    *HATCH_COLUMNS,
    *INTERVAL_COLUMNS,
    *AGE_COLUMNS,
    *FEATHER_COLUMNS,
    *FLEDGE_COLUMNS,
]


def nest_key() -> Column:
    return F.struct(*[F.col(c) for c in NEST_KEY])


def nest_days(obs: DataFrame, stages: StageCodes = StageCodes(), feathers: FeatherCodes = FeatherCodes()) -> DataFrame:
    """One row per (nest key struct, doy) with a boolean per code set seen that day."""
    sets = {**stages.groups(), **{f"f_{k}": v for k, v in feathers.groups().items()}}
    aggs = [F.bool_or(F.col("stage").isin(list(codes))).alias(name) for name, codes in sets.items()]
    return obs.select(nest_key().alias("nest"), "doy", "stage").groupBy("nest", "doy").agg(*aggs)


def nest_measures(obs: DataFrame, stages: StageCodes = StageCodes(), feathers: FeatherCodes = FeatherCodes()) -> DataFrame:
    """Per nest key struct: milestones, hatch estimate, fledge intervals, age bounds and plumage spans."""
    return measures_from_days(nest_days(obs, stages, feathers), feathers)


def measures_from_days(days: DataFrame, feathers: FeatherCodes = FeatherCodes()) -> DataFrame:
    """Nest measures from :func:`nest_days` rows (one per nest struct and day, one flag per code set)."""
    doy = F.col("doy")
    by_nest = Window.partitionBy("nest")
    days = days.withColumn("__c_last", F.max(F.when(F.col("chick"), doy)).over(by_nest))
    after_chick = doy > F.col("__c_last")
    agg = days.groupBy("nest").agg(
        last_time_where(F.col("egg"), doy).alias("e_last"),
        first_time_where(F.col("chick"), doy).alias("c_first"),
        last_time_where(F.col("chick"), doy).alias("c_last"),
        first_time_where(F.col("pip"), doy).alias("ep_date"),
        first_time_where(F.col("death"), doy).alias("death_date"),
        F.max(doy).alias("last_check"),
        first_time_where(F.col("empty"), doy).alias("n_first"),
        last_time_where(F.col("empty"), doy).alias("n_last"),
        first_time_where(F.col("empty") & after_chick, doy).alias("n_after_chick"),
        first_time_where(F.col("unknown") & after_chick, doy).alias("__u_after"),
        *[
            inclusive_span(first_time_where(F.col(f"f_{g}"), doy), last_time_where(F.col(f"f_{g}"), doy)).alias(g)
            for g in feathers.groups()
        ],
    )
    c = F.col
    dead = c("death_date").isNotNull()
    return agg.select(
        "nest",
        *MILESTONE_COLUMNS[:-1],
        F.when(c("n_after_chick").isNull(), c("__u_after")).alias("u_after_chick"),
        "down",
        "featheremerge",
        "feathered",
    ).select(
        "nest",
        *MILESTONE_COLUMNS,
        (c("c_first") - c("e_last")).alias("hatch_interval"),
        F.coalesce(c("ep_date").cast("double"), (c("e_last") + c("c_first")) / F.lit(2.0)).alias("hatch_date"),
        (c("n_after_chick") - c("c_last")).alias("f_interval_n"),
        (c("u_after_chick") - c("c_last")).alias("f_interval_u"),
        F.when(~dead, c("c_last") - c("c_first")).alias("c_min_age"),
        F.when(~dead, F.coalesce(c("n_after_chick"), c("u_after_chick")) - F.coalesce(c("e_last"), c("c_first"))).alias(
            "c_max_age"
        ),
        *FEATHER_COLUMNS,
    )


def _per_nest(obs: DataFrame, cols: list[str], stages: StageCodes, feathers: FeatherCodes) -> DataFrame:
    return unpack_key(nest_measures(obs, stages, feathers).select("nest", *cols), NEST_KEY, "nest")


def nest_milestones(obs: DataFrame, stages: StageCodes = StageCodes()) -> DataFrame:
    """Ten milestone days per nest-season (year, species, plot, nest_id, chamber)."""
    return _per_nest(obs, MILESTONE_COLUMNS, stages, FeatherCodes())


def hatch_estimate(obs: DataFrame, stages: StageCodes = StageCodes()) -> DataFrame:
    """Per nest-season: c_first - e_last, and the hatch day (pip day, else the unrounded midpoint)."""
    return _per_nest(obs, HATCH_COLUMNS, stages, FeatherCodes())


def fledge_intervals(obs: DataFrame, stages: StageCodes = StageCodes()) -> DataFrame:
    """Per nest-season: days from the last chick sighting to the first empty (or unknown) check after it."""
    return _per_nest(obs, INTERVAL_COLUMNS, stages, FeatherCodes())


def chick_age_bounds(obs: DataFrame, stages: StageCodes = StageCodes()) -> DataFrame:
    """Per nest-season: shortest and longest possible chick-rearing days; null after a death."""
    return _per_nest(obs, AGE_COLUMNS, stages, FeatherCodes())


def feather_durations(obs: DataFrame, feathers: FeatherCodes = FeatherCodes()) -> DataFrame:
    """Per nest-season and plumage group seen: first day, last day and inclusive span."""
    grouped = obs.withColumn("stage_group", code_group("stage", feathers.groups())).where(F.col("stage_group").isNotNull())
    return (
        grouped.groupBy(*NEST_KEY, "stage_group")
        .agg(F.min("doy").alias("first_day"), F.max("doy").alias("last_day"))
        .withColumn("days", inclusive_span("first_day", "last_day"))
    )


def feather_wide(obs: DataFrame, feathers: FeatherCodes = FeatherCodes()) -> DataFrame:
    """Plumage spans as one row per nest with a column per group, always all groups, in order."""
    spans = feather_durations(obs, feathers).select(nest_key().alias("nest"), "stage_group", "days")
    wide = long_to_wide(spans, ["nest"], "stage_group", "days", list(feathers.groups()))
    return unpack_key(wide, NEST_KEY, "nest")


def nest_summary(
    obs: DataFrame,
    fledge: DataFrame,
    stages: StageCodes = StageCodes(),
    feathers: FeatherCodes = FeatherCodes(),
) -> DataFrame:
    """One row per nest-season and nest type it was listed under: identity,
    milestones, hatch estimate, intervals, age bounds, plumage spans and the
    fledging-weight summary of the weighing group with equal year, species,
    nest_id and plot (chamber ignored; nulls match nothing).

    The nest types are their own distinct (nest, type) aggregate joined to the
    measures, so the milestone aggregates keep fixed-width buffers (a set of
    types in them would force the slower object aggregate).
    """
    measures = measures_from_days(nest_days(obs, stages, feathers), feathers)
    types = obs.select(nest_key().alias("nest"), "nest_type").distinct()
    rows = unpack_key(measures.join(types, "nest", "inner"), NEST_KEY, "nest").withColumn("nest_unique", nest_unique())
    return rows.join(fledge, WEIGHT_KEY, "left").select(*SUMMARY_COLUMNS)
