"""The sex of birds without a laboratory result, predicted from mass and wing length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmark.plans.registry.core import BAND
from fieldmark.plans.registry.follow_up import readable, species_code

FOLDS = 5


def known_sex(sex_results: DataFrame) -> DataFrame:
    """(band_number, female) of birds whose laboratory results hold exactly one of M and F."""
    tested = sex_results.where(F.col("sex").isin("M", "F")).groupBy(BAND).agg(F.min("sex").alias("sex"), F.max("sex").alias("other"))
    return tested.where(F.col("sex") == F.col("other")).select(BAND, (F.col("sex") == "F").alias("female"))


def _log_odds(female: Column, male: Column, all_female: Column, all_male: Column, weight: float) -> Column:
    """How much likelier a trait is among females than among males; ``weight`` birds of neither sex draw rare traits to even odds."""
    share = (female + male + 1) / (all_female + all_male + 1)
    return F.log((female + weight * share) / (all_female + weight)) - F.log((male + weight * share) / (all_male + weight))


def _beyond_chance(odds: Column, female: Column, male: Column, usual: Column) -> Column:
    """``odds``, or 0 if the females among these birds are within two standard errors of the ``usual`` share."""
    n = female + male
    off = female - n * usual
    return F.when(off * off > 4 * n * usual * (1 - usual), odds).otherwise(0.0)


def sex_from_measurements(banding: DataFrame, sex_results: DataFrame, step: float = 0.05, weight: float = 50.0) -> DataFrame:
    """Per bird of unknown sex with a measured handling: handlings, chance of being female and predicted sex.

    Masses and wing lengths fall into classes ``step`` wide on a log scale, and a
    naive Bayes model counts birds of known sex per species and class; ten-fold
    slips only fill classes of their own. A bird's log odds are the mean over its
    handlings plus those of its species, or of all birds where its species does
    not differ from even. Classes that tell no more than chance are left out, so
    that measurements without a signal do no harm. All counts are whole numbers, so reruns
    agree.

    ``holdout_accuracy`` covers every measured bird of known sex: each is
    predicted from counts without its own fifth of the birds. The prediction is
    null if no measured bird has a known sex.
    """
    level = lambda c: F.coalesce(F.floor(F.log(F.col(c)) / step), F.lit(-1000)).cast("int")
    measured = (
        banding.where(readable(BAND) & F.col("mass_g").isNotNull() & F.col("wing_mm").isNotNull())
        .distinct()
        .join(known_sex(sex_results), BAND, "left")
        .select(
            BAND,
            "female",
            (F.crc32(BAND) % FOLDS).alias("fold"),
            F.coalesce(species_code(), F.lit("")).alias("species"),
            F.inline(
                F.array(
                    F.struct(F.lit("species").alias("trait"), F.lit(0).alias("level")),
                    F.struct(F.lit("mass").alias("trait"), level("mass_g").alias("level")),
                    F.struct(F.lit("wing").alias("trait"), level("wing_mm").alias("level")),
                )
            ),
        )
    )
    # Rows per bird and trait level, so that what follows is joined to no more than that.
    birds = measured.groupBy(BAND, "female", "fold", "species", "trait", "level").agg(F.count(F.lit(1)).alias("n"))
    sexes = [F.count_if("female").alias("f"), F.count_if(~F.col("female")).alias("m")]
    known = birds.where(F.col("female").isNotNull())
    folds = F.explode(F.sequence(F.lit(0), F.lit(FOLDS)))  # the last one leaves no bird out
    counts = (
        known.groupBy("species", "trait", "level", "fold")
        .agg(*sexes)
        .select("species", "trait", "level", "f", "m", F.col("fold").alias("own"), folds.alias("fold"))
        .where("own != fold")
    )
    sums = [F.sum("f").alias("f"), F.sum("m").alias("m")]
    per_level = counts.groupBy("species", "trait", "level", "fold").agg(*sums)
    per_species = per_level.where("trait = 'species'").select("species", "fold", F.col("f").alias("all_f"), F.col("m").alias("all_m"))
    overall = per_species.groupBy("fold").agg(F.log((F.sum("all_f") + 1) / (F.sum("all_m") + 1)).alias("usual"))
    of_species = _beyond_chance(F.log((F.col("f") + 1) / (F.col("m") + 1)), F.col("f"), F.col("m"), F.lit(0.5))
    of_class = _log_odds(F.col("f"), F.col("m"), F.col("all_f"), F.col("all_m"), weight)
    odds = per_level.join(per_species, ["species", "fold"]).join(overall, "fold").select(
        "species",
        "trait",
        "level",
        "fold",
        F.when(F.col("trait") == "species", F.when(of_species == 0, F.col("usual")).otherwise(of_species))
        .otherwise(_beyond_chance(of_class, F.col("f"), F.col("m"), F.col("all_f") / (F.col("all_f") + F.col("all_m"))))
        .alias("odds"),
    )
    asked = birds.withColumn("fold", F.when(F.col("female").isNull(), F.lit(FOLDS)).otherwise(F.col("fold")).cast("int"))
    # Rounded to whole billionths, so that the order of adding does not matter.
    share = F.round(F.coalesce("odds", F.lit(0.0)) * 1e9).cast("long") * F.col("n")
    scored = (
        asked.join(odds, ["species", "trait", "level", "fold"], "left")
        .groupBy(BAND, "female")
        .agg(F.sum(F.when(F.col("trait") == "species", F.col("n"))).alias("n_measured"), F.sum(share).alias("odds"))
        .withColumn("p_female", 1 / (1 + F.exp(-F.col("odds") / F.col("n_measured") / 1e9)))
    )
    right = (F.col("p_female") >= 0.5) == F.col("female")
    accuracy = scored.where(F.col("female").isNotNull()).select(F.avg(right.cast("int"))).scalar()
    p = F.when(F.col("holdout_accuracy").isNotNull(), F.col("p_female"))
    return (
        scored.where(F.col("female").isNull())
        .withColumn("holdout_accuracy", accuracy)
        .select(BAND, "n_measured", p.alias("p_female"), F.when(p >= 0.5, "F").when(p < 0.5, "M").alias("predicted_sex"), "holdout_accuracy")
    )
