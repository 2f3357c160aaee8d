"""Reviews of the nest checks: contradictory codes, how monitoring ended, and the
daily survival of nests.

All three start from the nest observations reduced to one row per nest and day
(or per nest), which combines map-side; later steps see at most 366 days per nest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmark.config import NestSheetLayout, StageCodes
from fieldmark.functions.logic import code_group
from fieldmark.operators.joins import unpack_key
from fieldmark.plans.nests.milestones import nest_days, nest_key
from fieldmark.plans.nests.sheets import NEST_KEY, sheet_days


def nest_contradictions(obs: DataFrame, stages: StageCodes = StageCodes()) -> DataFrame:
    """One row per nest and contradiction between its checks, with the two days that disagree.

    ``chick_after_death``, ``egg_after_chick`` and ``pip_after_chick`` compare
    milestone days; ``empty_between_chicks`` is the first day an empty nest was
    noted between two chick days, with the next chick day after it. Codes of the
    same day never contradict each other.
    """
    doy = F.col("doy")
    nest = Window.partitionBy("nest")
    later = nest.orderBy(doy.desc()).rowsBetween(Window.unboundedPreceding, -1)
    chick_day = F.when(F.col("chick"), doy)
    days = nest_days(obs, stages).withColumns({"next_chick": F.min(chick_day).over(later), "first_chick": F.min(chick_day).over(nest)})
    between = F.col("empty") & (doy > F.col("first_chick")) & F.col("next_chick").isNotNull()
    per_nest = days.groupBy("nest").agg(
        F.min(chick_day).alias("c_first"),
        F.max(chick_day).alias("c_last"),
        F.max(F.when(F.col("egg"), doy)).alias("e_last"),
        F.min(F.when(F.col("pip"), doy)).alias("ep_date"),
        F.min(F.when(F.col("death"), doy)).alias("death_date"),
        F.min(F.when(between, doy)).alias("n_between"),
        F.min(F.when(between, F.col("next_chick"))).alias("c_again"),
    )

    def found(problem: str, day: str, other: str):
        entry = F.struct(F.lit(problem).alias("problem"), F.col(day).alias("day"), F.col(other).alias("other_day"))
        return F.when(F.col(other) > F.col(day), entry)

    problems = F.array(
        found("chick_after_death", "death_date", "c_last"),
        found("egg_after_chick", "c_first", "e_last"),
        found("pip_after_chick", "c_first", "ep_date"),
        found("empty_between_chicks", "n_between", "c_again"),
    )
    return per_nest.select("nest", F.inline(F.array_compact(problems))).select(*[f"nest.{c}" for c in NEST_KEY], "problem", "day", "other_day")


def monitoring_end(
    obs: DataFrame, sheet: DataFrame, stages: StageCodes = StageCodes(), layout: NestSheetLayout = NestSheetLayout()
) -> DataFrame:
    """Per nest-season: what its last check found, and whether its sheets went on without it.

    ``sheet_end`` is the last day any of the nest's sheets has a column for;
    ``stopped_early`` is true when checks of a nest with an egg, a pipping egg
    or a chick ended before that day. If a day has several codes, the first of
    dead, chick, pip, egg, empty and unknown counts.
    """
    states = {
        "dead": stages.death,
        "chick": stages.chick,
        "pip": stages.pip,
        "egg": stages.egg,
        "empty": stages.empty,
        "unknown": stages.unknown,
    }
    names = [*states, "other"]
    rank = F.array_position(F.array(*map(F.lit, names)), F.coalesce(code_group("stage", states), F.lit("other"))).cast("int")
    ends = sheet_days(sheet, layout).select(layout.sheet_col, F.array_max("doys").alias("end"))
    # One row per nest and sheet, so that the join does not move single checks.
    per_sheet = obs.groupBy(nest_key().alias("nest"), layout.sheet_col).agg(F.max(F.struct("doy", (-rank).alias("order"))).alias("last"))
    per_nest = per_sheet.join(ends, layout.sheet_col).groupBy("nest").agg(F.max("last").alias("last"), F.max("end").alias("sheet_end"))
    state = F.element_at(F.array(*map(F.lit, names)), -F.col("last.order"))
    ended = per_nest.select(
        "nest",
        F.col("last.doy").alias("last_check"),
        state.alias("last_state"),
        "sheet_end",
        (F.col("sheet_end") - F.col("last.doy")).alias("days_unchecked"),
    )
    early = (F.col("days_unchecked") > 0) & F.col("last_state").isin("chick", "pip", "egg")
    return unpack_key(ended.withColumn("stopped_early", early), NEST_KEY, "nest")


def _most_likely_survival(survived_days, failures, steps: int = 60):
    """The daily survival s that maximises the product of s^t over survived and 1 - s^t over failed intervals.

    ``failures`` lists (t, n): n intervals of t days failed. The likelihood peaks
    where the survived days equal the sum of n t s^t / (1 - s^t), which grows with
    s, so halving the range [0, 1] finds it.
    """
    def expected(s):
        term = lambda f: f["n"] * f["t"] * F.pow(s, f["t"]) / -F.expm1(f["t"] * F.log(s))
        return F.aggregate(failures, F.lit(0.0), lambda total, f: total + term(f))

    def halve(r, _):
        middle = (r["low"] + r["high"]) / 2
        below = expected(middle) < survived_days
        return F.struct(F.when(below, middle).otherwise(r["low"]).alias("low"), F.when(below, r["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve, lambda r: (r["low"] + r["high"]) / 2)
    return F.when(F.size(failures) == 0, F.lit(1.0)).when(survived_days == 0, F.lit(0.0)).otherwise(found)


def nest_states(obs: DataFrame, stages: StageCodes = StageCodes()) -> DataFrame:
    """(nest key struct, doy, state) per day with a known state, the first of dead, chick, egg and empty that was noted."""
    state = (
        F.when(F.col("death"), F.lit("dead"))
        .when(F.col("chick"), F.lit("chick"))
        .when(F.col("egg") | F.col("pip"), F.lit("egg"))
        .when(F.col("empty"), F.lit("empty"))
    )
    return nest_days(obs, stages).select("nest", "doy", state.alias("state")).where(F.col("state").isNotNull())


def daily_nest_survival(obs: DataFrame, stages: StageCodes = StageCodes()) -> DataFrame:
    """Per season, plot and stage (egg or chick): intervals between checks, failures,
    days of exposure and the most likely daily survival.

    An interval joins two successive checks with a known state. It fails if it
    ends with a death, or goes from egg to empty. From chick to empty the chick
    may have fledged, so such intervals are left out. Counting intervals by their
    length makes the estimate fair to nests found late or visited unevenly.
    """
    days = nest_states(obs, stages)
    order = Window.partitionBy("nest").orderBy("doy")
    spans = days.select(
        "nest",
        F.col("state").alias("stage"),
        F.lead("state").over(order).alias("next"),
        (F.lead("doy").over(order) - F.col("doy")).alias("t"),
    ).where(F.col("stage").isin("egg", "chick") & F.col("next").isNotNull() & ~((F.col("stage") == "chick") & (F.col("next") == "empty")))
    failed = F.col("next").isin("dead", "empty")
    by_length = spans.groupBy("nest.year", "nest.plot", "stage", "t").agg(F.count(F.lit(1)).alias("n"), F.count_if(failed).alias("n_failed"))
    totals = by_length.groupBy("year", "plot", "stage").agg(
        F.sum("n").alias("n_intervals"),
        F.sum("n_failed").alias("n_failures"),
        F.sum(F.col("n") * F.col("t")).alias("exposure_days"),
        F.sum((F.col("n") - F.col("n_failed")) * F.col("t")).alias("survived_days"),
        # One entry per length in days, so 365 at most.
        F.array_sort(F.collect_list(F.when(F.col("n_failed") > 0, F.struct("t", F.col("n_failed").alias("n"))))).alias("failures"),
    )
    survival = _most_likely_survival(F.col("survived_days"), F.col("failures"))
    return totals.select("year", "plot", "stage", "n_intervals", "n_failures", "exposure_days", survival.alias("daily_survival"))
