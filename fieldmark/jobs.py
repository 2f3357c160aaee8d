"""One function per job, each taking a SparkSession and the folder that holds the
monitoring logs as parquet tables (``banding``, ``sex_results``, ``tagging``,
``nest_sheet``, ``chick_weights``, and ``events`` for the generic timeline jobs).

Nothing is collected to the driver. Ingest jobs write their clean table and
quarantine, and the jobs of the core bird table, the retrieval lists and the nest
classification write headed CSV, to ``out_dir`` or a new folder under the session's
shared folder (``spark.checkpoint.dir``); they return the stored table. All others
return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmark.config import Thresholds
from fieldmark.operators.clean import write_with_quarantine
from fieldmark.plans import quality
from fieldmark.plans import season_report as sr
from fieldmark.plans.events import timeline as ev
from fieldmark.plans.nests import audits as na
from fieldmark.plans.nests import course as nc
from fieldmark.plans.nests import milestones as ms
from fieldmark.plans.nests import outcome as oc
from fieldmark.plans.nests import reviews as nr
from fieldmark.plans.nests import sheets as sh
from fieldmark.plans.nests import weights as wt
from fieldmark.plans.registry import audits as ra
from fieldmark.plans.registry import core as rc
from fieldmark.plans.registry import effort as ef
from fieldmark.plans.registry import follow_up as fu
from fieldmark.plans.registry import loggers as lg
from fieldmark.plans.registry import matching as mt
from fieldmark.plans.registry import revisions as rv
from fieldmark.plans.registry import sexing as sx
from fieldmark.session import new_run_dir
from fieldmark.sources.csv import write_csv
from fieldmark.sources.sheets import read_log, read_nest_sheets
from fieldmark.sources.tables import read_table

MONITORING_TABLES = ["banding", "sex_results", "tagging", "nest_sheet", "chick_weights"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _registry(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _t(spark, root, "banding"), _t(spark, root, "sex_results"), _t(spark, root, "tagging")


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return sh.nest_observations(_t(spark, root, "nest_sheet"))


def _clean_weights(spark: SparkSession, root: str) -> DataFrame:
    return wt.clean_weights(_t(spark, root, "chick_weights"))


def _summary(spark: SparkSession, root: str, fledge_weight: float = Thresholds().fledge_weight) -> DataFrame:
    fledge = wt.fledge_weight_summary(_clean_weights(spark, root), fledge_weight)
    return ms.nest_summary(_observations(spark, root), fledge)


def _written(df: DataFrame, path: str, sort_by: str | None = None) -> DataFrame:
    """Write ``df`` as headed CSV, replacing the previous output, and return its rows.

    In CSV the text ``NA`` and a missing value look the same, so the rows are
    first stored as parquet, and returned from there.
    """
    rows = new_run_dir(df.sparkSession, "rows")
    df.write.parquet(rows)
    stored = df.sparkSession.read.schema(df.schema).parquet(rows)
    if sort_by:
        stored = stored.orderBy(F.col(sort_by).asc_nulls_last())
    write_csv(stored, path)
    return stored


# ------------------------------------------------------------------ registry

def banding_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean handling table and its quarantine in one pass; return the clean table."""
    out = out_dir or new_run_dir(spark, "banding_ingest")
    return write_with_quarantine(rc.banding_with_reason(_t(spark, root, "banding")), out).select(*_t(spark, root, "banding").columns)


def tagging_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean deployment table (keyed by band_number) and its quarantine; return the clean table."""
    out = out_dir or new_run_dir(spark, "tagging_ingest")
    clean = write_with_quarantine(rc.tagging_with_reason(_t(spark, root, "tagging")), out)
    cols = ["band_number" if c == "band" else c for c in _t(spark, root, "tagging").columns]
    return clean.select(*cols)


def resolve_sex(spark: SparkSession, root: str) -> DataFrame:
    b, s, _ = _registry(spark, root)
    return rc.resolve_sex(b, s)


def sample_summary(spark: SparkSession, root: str) -> DataFrame:
    return rc.sample_summary(_t(spark, root, "banding"))


def tag_summary(spark: SparkSession, root: str) -> DataFrame:
    return rc.tag_summary(_t(spark, root, "tagging"))


def tag_status(spark: SparkSession, root: str) -> DataFrame:
    return rc.tag_status(_t(spark, root, "tagging"))


def core_bird_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "core_bird_table")
    return _written(rc.core_bird_table(*_registry(spark, root)), out)


def core_bird_table_distinct(spark: SparkSession, root: str) -> DataFrame:
    return rc.core_bird_table_distinct(*_registry(spark, root))


def tags_to_retrieve(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "tags_to_retrieve")
    return _written(rc.tags_to_retrieve(*_registry(spark, root)), out)


def tags_to_retrieve_distinct(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "tags_to_retrieve_distinct")
    return _written(rc.tags_to_retrieve_distinct(*_registry(spark, root)), out, sort_by="band_number")


def birds_needing_sex_results(spark: SparkSession, root: str) -> DataFrame:
    b, s, _ = _registry(spark, root)
    return ra.birds_needing_sex_results(b, s)


def sex_result_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ra.sex_result_conflicts(_t(spark, root, "sex_results"))


def field_vs_lab_sex(spark: SparkSession, root: str) -> DataFrame:
    b, s, _ = _registry(spark, root)
    return ra.field_vs_lab_sex(b, s)


def orphan_deployments(spark: SparkSession, root: str) -> DataFrame:
    b, _, t = _registry(spark, root)
    return ra.orphan_deployments(t, b)


def orphan_sex_results(spark: SparkSession, root: str) -> DataFrame:
    b, s, _ = _registry(spark, root)
    return ra.orphan_sex_results(s, b)


def tag_redeployments(spark: SparkSession, root: str) -> DataFrame:
    return ra.tag_redeployments(_t(spark, root, "tagging"))


def tag_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return ra.tag_outcomes(_t(spark, root, "tagging"))


def open_tags_by_colony(spark: SparkSession, root: str) -> DataFrame:
    return ra.open_tags_by_colony(_t(spark, root, "tagging"))


def late_entries(spark: SparkSession, root: str) -> DataFrame:
    b, _, t = _registry(spark, root)
    return ra.late_entries(b, t)


def sampling_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ra.sampling_coverage_by_year(_t(spark, root, "banding"))


def bird_handling_history(spark: SparkSession, root: str) -> DataFrame:
    return ra.bird_handling_history(_t(spark, root, "banding"))


def tag_deployment_durations(spark: SparkSession, root: str) -> DataFrame:
    return ra.tag_deployment_durations(_t(spark, root, "tagging"))


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    return ra.return_rates(_t(spark, root, "banding"))


def logger_data_recovery(spark: SparkSession, root: str) -> DataFrame:
    return ra.logger_data_recovery(_t(spark, root, "tagging"))


def distinct_birds_approx(spark: SparkSession, root: str) -> DataFrame:
    return ra.distinct_birds_approx(_t(spark, root, "banding"))


def mass_typo_audit(spark: SparkSession, root: str) -> DataFrame:
    return ra.mass_typo_audit(_t(spark, root, "banding"))


def morphometric_summary(spark: SparkSession, root: str) -> DataFrame:
    return ra.morphometric_summary(_t(spark, root, "banding"))


def open_tag_last_sighting(spark: SparkSession, root: str) -> DataFrame:
    return fu.open_tag_last_sighting(_t(spark, root, "tagging"), _t(spark, root, "banding"))


def logger_effect_on_return(spark: SparkSession, root: str) -> DataFrame:
    return fu.logger_effect_on_return(_t(spark, root, "banding"), _t(spark, root, "tagging"))


def ring_typo_candidates(spark: SparkSession, root: str) -> DataFrame:
    return fu.ring_typo_candidates(_t(spark, root, "tagging"), _t(spark, root, "banding"))


def adult_survival(spark: SparkSession, root: str) -> DataFrame:
    return fu.adult_survival(_t(spark, root, "banding"))


def sex_from_measurements(spark: SparkSession, root: str) -> DataFrame:
    return sx.sex_from_measurements(_t(spark, root, "banding"), _t(spark, root, "sex_results"))


def registry_repair_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the three logs with restored rings, each with a quarantine of rows without one; return the repairs."""
    out = out_dir or new_run_dir(spark, "registry_repair_run")
    repaired = {}
    for name, ring in (("banding", "band_number"), ("sex_results", "band_number"), ("tagging", "band")):
        stored = write_with_quarantine(rv.with_repaired_ring(_t(spark, root, name), ring), f"{out}/{name}")
        repaired[name] = stored.select("stored_band", F.col(ring).alias("repaired_band"))
    return rv.ring_repairs(repaired, _t(spark, root, "banding"))


def unread_ring_matches(spark: SparkSession, root: str) -> DataFrame:
    return mt.unread_ring_matches(_t(spark, root, "banding"))


def breeding_pairs(spark: SparkSession, root: str) -> DataFrame:
    return mt.breeding_pairs(_t(spark, root, "banding"), _t(spark, root, "sex_results"))


def logger_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return lg.logger_overlaps(_t(spark, root, "tagging"))


def logger_mass_change(spark: SparkSession, root: str) -> DataFrame:
    return lg.logger_mass_change(_t(spark, root, "tagging"), _t(spark, root, "banding"))


def logger_return_curve(spark: SparkSession, root: str) -> DataFrame:
    return lg.logger_return_curve(_t(spark, root, "tagging"))


def field_trips(spark: SparkSession, root: str, max_gap: int = 3) -> DataFrame:
    return ef.field_trips(_t(spark, root, "banding"), max_gap)


def return_rate_ranges(spark: SparkSession, root: str) -> DataFrame:
    return ef.return_rate_ranges(_t(spark, root, "banding"), _t(spark, root, "tagging"))


def implausible_measurements(spark: SparkSession, root: str) -> DataFrame:
    return ef.implausible_measurements(_t(spark, root, "banding"))


# ------------------------------------------------------------------ nests

def nest_observations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the long observations table and the rejected-sheet quarantine; return the stored observations."""
    out = out_dir or new_run_dir(spark, "nest_observations")
    return sh.store_observations(_t(spark, root, "nest_sheet"), out)


def sheet_day_labels(spark: SparkSession, root: str) -> DataFrame:
    return sh.sheet_day_labels(_t(spark, root, "nest_sheet"))


def clean_weights(spark: SparkSession, root: str) -> DataFrame:
    return _clean_weights(spark, root)


def chick_weight_typos(spark: SparkSession, root: str) -> DataFrame:
    return wt.chick_weight_typos(_clean_weights(spark, root))


def chick_growth_rates(spark: SparkSession, root: str) -> DataFrame:
    return wt.chick_growth_rates(_clean_weights(spark, root))


def weight_date_audit(spark: SparkSession, root: str) -> DataFrame:
    return wt.weight_date_audit(_t(spark, root, "chick_weights"))


def fledge_weight_summary(spark: SparkSession, root: str) -> DataFrame:
    return wt.fledge_weight_summary(_clean_weights(spark, root))


def nests_without_chicks(spark: SparkSession, root: str) -> DataFrame:
    return na.nests_without_chicks(_observations(spark, root))


def nest_milestones(spark: SparkSession, root: str) -> DataFrame:
    return ms.nest_milestones(_observations(spark, root))


def hatch_estimate(spark: SparkSession, root: str) -> DataFrame:
    return ms.hatch_estimate(_observations(spark, root))


def fledge_intervals(spark: SparkSession, root: str) -> DataFrame:
    return ms.fledge_intervals(_observations(spark, root))


def chick_age_bounds(spark: SparkSession, root: str) -> DataFrame:
    return ms.chick_age_bounds(_observations(spark, root))


def feather_durations(spark: SparkSession, root: str) -> DataFrame:
    return ms.feather_durations(_observations(spark, root))


def feather_wide(spark: SparkSession, root: str) -> DataFrame:
    return ms.feather_wide(_observations(spark, root))


def nest_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root)


def failure_flags(spark: SparkSession, root: str) -> DataFrame:
    return oc.failure_flags(_summary(spark, root)).select(*oc.NEST_ROW_KEY, *oc.FLAG_COLUMNS)


def nest_success(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the quarantine of rejected sheets, the observations and the classification; return the stored classification.

    With ``fmt`` "csv" the folder holds spreadsheet exports (see :func:`read_log`).
    """
    out = out_dir or new_run_dir(spark, "nest_success")
    observations = sh.store_observations(read_nest_sheets(spark, root, fmt, out), out)
    fledge = wt.fledge_weight_summary(wt.clean_weights(read_log(spark, root, "chick_weights", fmt)))
    return _written(oc.nest_success(ms.nest_summary(observations, fledge)), f"{out}/nest_success")


def classify_with_thresholds(spark: SparkSession, root: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    return oc.classify_with_thresholds(_summary(spark, root, thresholds.fledge_weight), thresholds)


def evidence_signals(spark: SparkSession, root: str) -> DataFrame:
    return oc.evidence_signals(_summary(spark, root))


def nest_success_counts(spark: SparkSession, root: str) -> DataFrame:
    return oc.nest_success_counts(oc.nest_success(_summary(spark, root)))


def nest_success_by_type(spark: SparkSession, root: str) -> DataFrame:
    return oc.nest_success_by_type(oc.nest_success(_summary(spark, root)))


def stage_code_inventory(spark: SparkSession, root: str) -> DataFrame:
    return na.stage_code_inventory(_t(spark, root, "nest_sheet"))


def stage_group_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return na.stage_group_daily_counts(_observations(spark, root))


def nests_listed_twice(spark: SparkSession, root: str) -> DataFrame:
    return na.nests_listed_twice(_t(spark, root, "nest_sheet"))


def nest_label_collisions(spark: SparkSession, root: str) -> DataFrame:
    return na.nest_label_collisions(_observations(spark, root))


def plot_alias_audit(spark: SparkSession, root: str) -> DataFrame:
    return na.plot_alias_audit(_t(spark, root, "nest_sheet"), _t(spark, root, "chick_weights"))


def weights_without_nest(spark: SparkSession, root: str) -> DataFrame:
    return na.weights_without_nest(_clean_weights(spark, root), _observations(spark, root))


def chick_growth_by_age(spark: SparkSession, root: str) -> DataFrame:
    return na.chick_growth_by_age(_clean_weights(spark, root), ms.hatch_estimate(_observations(spark, root)))


def hatch_date_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return na.hatch_date_quantiles(ms.hatch_estimate(_observations(spark, root)))


def nest_contradictions(spark: SparkSession, root: str) -> DataFrame:
    return nr.nest_contradictions(_observations(spark, root))


def monitoring_end(spark: SparkSession, root: str) -> DataFrame:
    return nr.monitoring_end(_observations(spark, root), _t(spark, root, "nest_sheet"))


def daily_nest_survival(spark: SparkSession, root: str) -> DataFrame:
    return nr.daily_nest_survival(_observations(spark, root))


def nest_course(spark: SparkSession, root: str) -> DataFrame:
    return nc.nest_course(_observations(spark, root))


def chick_growth_curves(spark: SparkSession, root: str) -> DataFrame:
    return nc.chick_growth_curves(_clean_weights(spark, root), ms.hatch_estimate(_observations(spark, root)))


# ------------------------------------------------------------------ whole-snapshot checks and reports

def season_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the yearly report as headed CSV; return its rows."""
    out = out_dir or new_run_dir(spark, "season_report")
    fledge = wt.fledge_weight_summary(_clean_weights(spark, root))
    classified = oc.nest_success(ms.nest_summary(_observations(spark, root), fledge))
    return _written(sr.season_report(_t(spark, root, "banding"), _t(spark, root, "tagging"), classified, fledge), out, sort_by="year")


def _monitoring(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: _t(spark, root, name) for name in MONITORING_TABLES}


def value_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.coded_value_domains(_monitoring(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_profile(_monitoring(spark, root))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_rows_report(_monitoring(spark, root))


# ------------------------------------------------------------------ generic events

def event_milestones(spark: SparkSession, root: str) -> DataFrame:
    return ev.event_milestones(_t(spark, root, "events"))


def event_first_crossing(spark: SparkSession, root: str, threshold: float = 195.0) -> DataFrame:
    return ev.event_first_crossing(_t(spark, root, "events"), threshold)
