"""Chick weighings: date parsing, the excluded cohort, the fledging-weight summary,
weighings keyed in ten times too large, and growth rates without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmark.config import Thresholds, WeightCohortExclusion
from fieldmark.functions.dates import day_of_year, parse_month_day_year
from fieldmark.functions.text import trim_whitespace
from fieldmark.operators.clean import exclude_cohort
from fieldmark.operators.joins import with_key
from fieldmark.operators.summaries import scale_slip_flags
from fieldmark.operators.timeline import first_crossing

WEIGHT_KEY = ["year", "species", "nest_id", "plot"]
CLEAN_COLUMNS = ["row_seq", "year", "species", "nest_id", "plot", "chamber", "date", "doy", "chick_weight"]
FLEDGE_COLUMNS = ["ever_fledged_weight", "fledge_weight_day", "fledge_weight_value", "max_weight"]


def parsed_weights(weights: DataFrame, exclusion: WeightCohortExclusion = WeightCohortExclusion()) -> DataFrame:
    """Kept weighings with every input column plus the parsed ``date`` and ``doy``.

    A row whose exclusion test is unknown (one of species/year null, the other
    matching) is dropped as well. Rows with no date or weight stay.
    """
    kept = exclude_cohort(weights, {"species": exclusion.species, "year": exclusion.year})
    dated = kept.withColumn("date", parse_month_day_year("date_clean"))
    return dated.withColumn("doy", day_of_year("date"))


def clean_weights(weights: DataFrame, exclusion: WeightCohortExclusion = WeightCohortExclusion()) -> DataFrame:
    """Weighings with a parsed date and day of year, without the cohort that lacks nest ids."""
    return parsed_weights(weights, exclusion).select(*CLEAN_COLUMNS)


def fledge_weight_summary(clean: DataFrame, threshold: float = Thresholds().fledge_weight) -> DataFrame:
    """Per weighing group (year, species, nest_id, plot as stored; chamber ignored):
    whether a chick reached ``threshold`` grams, the first such day, the weight
    of that day's first weighing (file order, may be under the threshold) and
    the peak weight."""
    out = first_crossing(
        clean,
        WEIGHT_KEY,
        day="doy",
        value="chick_weight",
        order="row_seq",
        threshold=threshold,
        reached="ever_fledged_weight",
        first_day="fledge_weight_day",
        value_at="fledge_weight_value",
        peak="max_weight",
    )
    return out.select(*WEIGHT_KEY, *FLEDGE_COLUMNS)


def weight_date_audit(weights: DataFrame, exclusion: WeightCohortExclusion = WeightCohortExclusion()) -> DataFrame:
    """Date texts of kept weighings that do not parse, with row and weighed counts."""
    return (
        parsed_weights(weights, exclusion)
        .where(F.col("date").isNull())
        .groupBy("date_clean")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("chick_weight").alias("n_with_weight"))
    )


def flagged_weights(clean: DataFrame, factor: float = 10.0) -> DataFrame:
    """Weighings with a weight, each with ``slip``: whether it looks keyed in ``factor`` times too large.

    The reference is the approximate median weight of the species (trimmed,
    upper-case code) in the same fortnight of the season, since chicks grow from
    hatchling to fledgling within a few. Undated weighings of a season are
    compared with each other.
    """
    coded = clean.withColumns({"species_code": F.upper(trim_whitespace("species")), "fortnight": F.floor(F.col("doy") / 14)})
    return scale_slip_flags(coded, ["year", "species_code", "fortnight"], "chick_weight", factor)


def chick_weight_typos(
    clean: DataFrame, factor: float = 10.0, threshold: float = Thresholds().fledge_weight
) -> DataFrame:
    """Kept weighings that look keyed in ``factor`` times too large (see
    :func:`flagged_weights`), and whether each one fakes a fledging-weight crossing.

    ``fakes_crossing`` is true when the weighing reaches ``threshold`` while no
    unflagged weighing of its weighing group (year, species, nest_id, plot as
    stored, nulls equal) does: without the slip the group would not have
    reached the fledging weight.
    """
    flagged = with_key(flagged_weights(clean, factor), WEIGHT_KEY, "__nest")
    reaches = F.col("chick_weight") >= F.lit(threshold)
    crossed = flagged.where(reaches & ~F.col("slip")).select("__nest").distinct().withColumn("__crossed", F.lit(True))
    return (
        flagged.where("slip")
        .join(crossed, "__nest", "left")
        .select(
            "row_seq",
            *WEIGHT_KEY,
            "chamber",
            "date",
            "chick_weight",
            F.col("reference").alias("median_weight"),
            "ratio",
            F.col("suggested").alias("suggested_weight"),
            (reaches & F.col("__crossed").isNull()).alias("fakes_crossing"),
        )
    )


def chick_growth_rates(clean: DataFrame, factor: float = 10.0) -> DataFrame:
    """Per weighing group (year, species, nest_id, plot as stored, nulls equal): the
    least-squares growth rate of chick weight in grams per day, its intercept
    and r2, over dated weighings without ten-fold slips (see
    :func:`flagged_weights`); also weighings used, slips left out, first and
    last day weighed and the peak weight.

    Regression sums are fixed-width partial aggregates, so a group holding a
    large share of all weighings is reduced in every task before it moves. The
    rate is null with fewer than two distinct days.
    """
    flagged = flagged_weights(clean, factor)
    used = ~F.col("slip") & F.col("doy").isNotNull()
    y, x = F.when(used, F.col("chick_weight")), F.when(used, F.col("doy").cast("double"))
    return flagged.groupBy(*WEIGHT_KEY).agg(
        F.regr_count(y, x).alias("n_weighings"),
        F.count_if(F.col("slip")).alias("n_slips"),
        F.min(F.when(used, F.col("doy"))).alias("first_day"),
        F.max(F.when(used, F.col("doy"))).alias("last_day"),
        F.max(y).alias("peak_weight"),
        F.regr_slope(y, x).alias("growth_g_per_day"),
        F.regr_intercept(y, x).alias("intercept_g"),
        F.regr_r2(y, x).alias("r2"),
    )
