"""Registry checks: birds awaiting lab results, sex conflicts, orphan rows,
logger reuse and outcomes, field planning counts, sampling coverage and masses
keyed in ten times too large.

Each check aggregates per band (or per group) before any join, so joins only
ever see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmark.functions.dates import utc_date
from fieldmark.functions.text import blank_to_null, is_blank, trim_whitespace
from fieldmark.operators.clean import blanks_to_null
from fieldmark.operators.summaries import scale_slip_flags
from fieldmark.operators.timeline import any_match
from fieldmark.plans.registry.core import BAND, is_open

LATE_DAYS = 30
#: Written when a ring could not be read; it stands for many birds.
UNREADABLE_RING = "9999-99999"


def _banded(banding: DataFrame) -> DataFrame:
    return banding.where(~is_blank(BAND))


def _ring_set(banding: DataFrame) -> DataFrame:
    """Distinct non-null rings of the banding log (combined map-side before the shuffle)."""
    return banding.select(BAND).where(F.col(BAND).isNotNull()).distinct()


def birds_needing_sex_results(banding: DataFrame, sex_results: DataFrame) -> DataFrame:
    """Birds with blood, feather or FTA samples but no laboratory sex result yet."""
    per_band = (
        _banded(banding)
        .groupBy(BAND)
        .agg(
            any_match(F.col("blood_sample_taken") == "Y").alias("blood_collected"),
            any_match(F.col("feather_sample_taken") == "Y").alias("feather_collected"),
            any_match(F.col("tests_performed_desc") == "FTA").alias("fta_test"),
            F.count(F.lit(1)).alias("n_handlings"),
            F.max("year").alias("last_year"),
        )
        .where(F.col("blood_collected") | F.col("feather_collected") | F.col("fta_test"))
    )
    tested = sex_results.select(BAND).where(F.col(BAND).isNotNull())
    return per_band.join(tested, BAND, "left_anti")


def sex_result_conflicts(sex_results: DataFrame) -> DataFrame:
    """Bands with two or more lab results; ``conflicting`` when their sexes differ (exact text)."""
    s = sex_results.select(blank_to_null(BAND).alias(BAND), blank_to_null("sex").alias("sex")).where(
        F.col(BAND).isNotNull()
    )
    return (
        s.groupBy(BAND)
        .agg(F.count(F.lit(1)).alias("n_results"), F.array_sort(F.collect_set("sex")).alias("sexes"))
        .where(F.col("n_results") >= 2)
        .withColumn("conflicting", F.size("sexes") >= 2)
    )


def field_vs_lab_sex(banding: DataFrame, sex_results: DataFrame) -> DataFrame:
    """Birds whose field-recorded sex (M or F) on some handling contradicts a single lab sex."""
    lab = (
        sex_results.where(~is_blank(BAND) & F.col("sex").isin("M", "F"))
        .groupBy(BAND)
        .agg(F.min("sex").alias("__lo"), F.max("sex").alias("__hi"))
        .where(F.col("__lo") == F.col("__hi"))
        .select(BAND, F.col("__lo").alias("lab_sex"))
    )
    hand = (
        _banded(banding)
        .groupBy(BAND)
        .agg(
            F.count(F.lit(1)).alias("n_handlings"),
            F.count_if(F.col("sex") == "M").alias("__m"),
            F.count_if(F.col("sex") == "F").alias("__f"),
        )
    )
    return (
        lab.join(hand, BAND, "inner")
        .withColumn("n_disagree", F.when(F.col("lab_sex") == "M", F.col("__f")).otherwise(F.col("__m")))
        .where(F.col("n_disagree") > 0)
        .select(BAND, "lab_sex", "n_disagree", "n_handlings")
    )


def orphan_deployments(tagging: DataFrame, banding: DataFrame) -> DataFrame:
    """Deployments on rings that never appear in the banding log (exact text)."""
    t = blanks_to_null(tagging).where(F.col("band").isNotNull())
    rings = _ring_set(banding)
    return t.join(rings, t["band"] == rings[BAND], "left_anti").select(
        "band",
        "tag_id",
        "tag_model",
        "year",
        "colony",
        "deploy_date",
        "time_local_retrieve",
        F.col("time_local_retrieve").isNull().alias("open"),
        "entered_at",
    )


def orphan_sex_results(sex_results: DataFrame, banding: DataFrame) -> DataFrame:
    """Lab results whose ring is null, blank, or absent from the banding log."""
    s = blanks_to_null(sex_results)
    rings = _ring_set(banding)
    return s.join(rings, s[BAND] == rings[BAND], "left_anti").select(
        "lab_sample_id", BAND, "species", "sex", "method", "result_date"
    )


def tag_redeployments(tagging: DataFrame) -> DataFrame:
    """Loggers deployed on two or more birds, with their deployment span; repeated rows count once."""
    rows = tagging.where(~is_blank("tag_id")).distinct()
    return (
        rows.groupBy("tag_id")
        .agg(
            F.count_distinct(blank_to_null("band")).alias("n_birds"),
            F.count(F.lit(1)).alias("n_deployments"),
            F.min("deploy_date").alias("first_deploy"),
            F.max("deploy_date").alias("last_deploy"),
            F.count_if(is_open()).alias("n_open"),
        )
        .where(F.col("n_birds") >= 2)
    )


def tag_outcomes(tagging: DataFrame) -> DataFrame:
    """Per season and logger model: deployments still out, lost, presumed retrieved, retrieved."""
    trl = F.col("time_local_retrieve")
    opened = is_open()
    lost = trl == "L"
    presumed = trl == "N"
    return (
        tagging.distinct()
        .groupBy("year", "tag_model")
        .agg(
            F.count(F.lit(1)).alias("n_deployments"),
            F.count_if(opened).alias("n_open"),
            F.count_if(lost).alias("n_lost"),
            F.count_if(presumed).alias("n_presumed"),
            F.count_if(~opened & ~lost & ~presumed).alias("n_retrieved"),
        )
    )


def open_tags_by_colony(tagging: DataFrame) -> DataFrame:
    """Per colony and season with open loggers: how many, on how many birds and burrows."""
    rows = tagging.where(is_open()).distinct()
    return rows.groupBy("colony", "year").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.count_distinct(blank_to_null("band")).alias("n_birds"),
        F.count_distinct(blank_to_null("burrow_id")).alias("n_burrows"),
    )


def late_entries(banding: DataFrame, tagging: DataFrame) -> DataFrame:
    """Per log and season: rows keyed in more than 30 days after the field day."""

    def delays(df: DataFrame, name: str, field_day: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"),
            "year",
            F.col(field_day).alias("__day"),
            F.datediff(utc_date("entered_at"), F.col(field_day)).alias("__delay"),
        )

    rows = delays(banding, "banding", "handling_date").unionByName(delays(tagging, "tagging", "deploy_date"))
    return rows.groupBy("table_name", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("__day").alias("n_dated"),
        F.count_if(F.col("__delay") > LATE_DAYS).alias("n_late"),
        F.max("__delay").alias("max_delay_days"),
    )


def sampling_coverage_by_year(banding: DataFrame) -> DataFrame:
    """Per season and species: distinct birds handled and those sampled for blood, feathers or FTA.

    Two aggregation levels (bird within season, then season) instead of several
    distinct counts, so each level combines map-side.
    """
    per_bird = (
        _banded(banding)
        .groupBy("year", "species", BAND)
        .agg(
            F.bool_or(F.col("blood_sample_taken") == "Y").alias("__b"),
            F.bool_or(F.col("feather_sample_taken") == "Y").alias("__f"),
            F.bool_or(F.col("tests_performed_desc") == "FTA").alias("__t"),
        )
    )
    return per_bird.groupBy("year", "species").agg(
        F.count(F.lit(1)).alias("n_birds"),
        F.count_if("__b").alias("n_blood"),
        F.count_if("__f").alias("n_feather"),
        F.count_if("__t").alias("n_fta"),
    )


def distinct_birds_approx(banding: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct birds per colony and season (HyperLogLog++), with exact row counts."""
    return (
        _banded(banding)
        .groupBy("colony", "year")
        .agg(
            F.approx_count_distinct(BAND, rsd=rsd).alias("n_birds_approx"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def bird_handling_history(banding: DataFrame) -> DataFrame:
    """Per ring: handlings, seasons and colonies seen, first and last season and day
    handled; the basis of survival and site-fidelity summaries."""
    b = _banded(banding)
    return b.groupBy(BAND).agg(
        F.count(F.lit(1)).alias("n_handlings"),
        F.count_distinct("year").alias("n_seasons"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct(blank_to_null("colony")).alias("n_colonies"),
        F.min("handling_date").alias("first_handled"),
        F.max("handling_date").alias("last_handled"),
    )


def tag_deployment_durations(tagging: DataFrame) -> DataFrame:
    """Per season and logger model: retrieved deployments with both dates, and their
    days out (mean, min, max). Negative spans are entry errors: counted, but not among the days."""
    rows = tagging.where(F.col("deploy_date").isNotNull() & F.col("retrieve_date").isNotNull()).distinct()
    days = F.datediff("retrieve_date", "deploy_date")
    valid = F.when(F.col("__days") >= 0, F.col("__days"))
    return (
        rows.withColumn("__days", days)
        .groupBy("year", "tag_model")
        .agg(
            F.count(F.lit(1)).alias("n_deployments"),
            F.avg(valid).alias("mean_days"),
            F.min(valid).alias("min_days"),
            F.max(valid).alias("max_days"),
            F.count_if(F.col("__days") < 0).alias("n_negative"),
        )
    )


def return_rates(banding: DataFrame) -> DataFrame:
    """Per colony and season: distinct birds handled there, how many were first handled
    (anywhere) in an earlier season, and that share; a measure of return and site fidelity.

    Uses handlings with a readable ring and a season. Both sides are reduced per ring
    before the join, so a ring handled very often is one row on each side.
    """
    b = _banded(banding).where(F.col("year").isNotNull() & (F.col(BAND) != UNREADABLE_RING))
    first = b.groupBy(BAND).agg(F.min("year").alias("__first"))
    seen = b.select("colony", "year", BAND).distinct()
    return (
        seen.join(first, BAND, "inner")
        .groupBy("colony", "year")
        .agg(
            F.count(F.lit(1)).alias("n_birds"),
            F.count_if(F.col("year") > F.col("__first")).alias("n_returning"),
        )
        .withColumn("share_returning", F.col("n_returning") / F.col("n_birds"))
    )


def logger_data_recovery(tagging: DataFrame) -> DataFrame:
    """Per season and logger model: retrieved deployments (distinct rows with a retrieval
    time other than blank, 'L' or 'N') by download status: Y, Partial, N, or unknown."""
    trl = F.col("time_local_retrieve")
    retrieved = tagging.where(~is_open() & (trl != "L") & (trl != "N")).distinct()
    dl = F.col("data_downloaded")
    return retrieved.groupBy("year", "tag_model").agg(
        F.count(F.lit(1)).alias("n_retrieved"),
        F.count_if(dl == "Y").alias("n_downloaded"),
        F.count_if(dl == "Partial").alias("n_partial"),
        F.count_if(dl == "N").alias("n_not_downloaded"),
        F.count_if(~F.coalesce(dl.isin("Y", "Partial", "N"), F.lit(False))).alias("n_unknown"),
    )


def mass_typo_audit(banding: DataFrame, factor: float = 10.0) -> DataFrame:
    """Handlings whose mass looks keyed in ``factor`` times too large, for correction
    before morphometric work.

    Masses are compared with the approximate median mass of their species
    (trimmed, upper-case code, so ``razo`` and ``RAZO`` share a median; null
    species form one group). Every handling with a mass is checked, the
    unreadable-ring placeholder included, as its mass was still measured.
    """
    coded = banding.withColumn("species_code", F.upper(trim_whitespace("species")))
    flagged = scale_slip_flags(coded, ["species_code"], "mass_g", factor)
    return flagged.where("slip").select(
        BAND,
        "species",
        "species_code",
        "year",
        "handling_date",
        "colony",
        "mass_g",
        F.col("reference").alias("median_mass_g"),
        "ratio",
        F.col("suggested").alias("suggested_mass_g"),
    )


def morphometric_summary(banding: DataFrame, factor: float = 10.0) -> DataFrame:
    """Per species code, age class and season: handlings and birds measured, and the
    mean, standard deviation, minimum and maximum of mass and wing length.

    Masses flagged by :func:`mass_typo_audit` are left out of the mass figures
    and counted in ``n_mass_slips``; wing lengths of those handlings still
    count. Statistics are per handling, so a bird handled often weighs more;
    ``n_birds`` gives the distinct rings behind each row (the unreadable-ring
    placeholder counts as one ring).
    """
    coded = banding.withColumns(
        {"species_code": F.upper(trim_whitespace("species")), "age_class": blank_to_null("age_class")}
    )
    flagged = scale_slip_flags(coded, ["species_code"], "mass_g", factor, keep_missing=True)
    mass = F.when(~F.col("slip"), F.col("mass_g"))
    wing = F.col("wing_mm")
    return flagged.groupBy("species_code", "age_class", "year").agg(
        F.count(F.lit(1)).alias("n_handlings"),
        F.count_distinct(blank_to_null(BAND)).alias("n_birds"),
        F.count(mass).alias("n_mass"),
        F.count_if(F.col("slip")).alias("n_mass_slips"),
        F.avg(mass).alias("mean_mass_g"),
        F.stddev_samp(mass).alias("sd_mass_g"),
        F.min(mass).alias("min_mass_g"),
        F.max(mass).alias("max_mass_g"),
        F.count(wing).alias("n_wing"),
        F.avg(wing).alias("mean_wing_mm"),
        F.stddev_samp(wing).alias("sd_wing_mm"),
        F.min(wing).alias("min_wing_mm"),
        F.max(wing).alias("max_wing_mm"),
    )
