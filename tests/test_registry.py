"""Registry jobs on small hand-built logs: the worked example and the edge cases
of blank text, null rings, retrieval codes and repeated rows."""

import datetime as dt

from fieldmark import jobs
from fieldmark.plans.registry import registry_sql
from tests.oracle import diff

TS = dt.datetime(2023, 8, 1, 12, 0)


def band(b, sex=None, blood=None, feather=None, tests=None, species="RAZO", year=2023):
    # band_number, species, prefix, suffix, year, handling_date, colony, burrow_id, capture_type, age_class,
    # sex, mass_g, wing_mm, blood, feather, fecal, tests, bander, notes, entered_at
    return (b, species, "1234", "5678", year, dt.date(2023, 7, 1), "Gull Island", "B7", "New", "Adult",
            sex, 700.0, 200.0, blood, feather, None, tests, "AM", None, TS)


def tag(b, tag_id, retrieve, burrow="B7"):
    # band, species, prefix, suffix, year, colony, burrow_id, bird_field_id, tag_id, tag_model, deploy_date,
    # time_utc_deploy, time_local_deploy, retrieve_date, time_local_retrieve, data_downloaded, notes, entered_at
    return (b, "RAZO", "1234", "5678", 2023, "Gull Island", burrow, "F1", tag_id, "GPS-X", dt.date(2023, 7, 2),
            "10:00", "07:30", None, retrieve, "", None, TS)


def sexr(b, sex, lab_id):
    return (b, "RAZO", "1234", "5678", sex, "PCR", lab_id, dt.date(2023, 9, 1))


WORKED = dict(
    banding=[
        band("B1", "M", "Y", "", ""),
        band("B1", "M", "N", "Y", "FTA"),
        band("B2", "", "N", "N", "FTA, fecal"),
        band("B3", "F", "", "", ""),
        band("B4", "", "y", "Y", "FTA"),
    ],
    sex_results=[sexr("B1", "F", "L1"), sexr("B2", "M", "L2")],
    tagging=[
        tag("B1", "T1", "10:00"),
        tag("B1", "T2", ""),
        tag("B2", "T3", "L"),
        tag("B2", "T3", "N"),
        tag("B4", "", ""),
        tag("B9", "T9", ""),
    ],
)


def test_core_bird_table_worked_example(spark, tables):
    root = tables(**WORKED)
    rows = sorted(
        (r.band_number, r.sex, r.blood_collected, r.feather_collected, r.fta_test, r.tagged, r.n_tags, r.tag_retrieval_needed)
        for r in jobs.core_bird_table(spark, root).collect()
    )
    assert rows == [
        ("B1", "F", True, True, True, True, 2, True),
        ("B1", "F", True, True, True, True, 2, True),
        ("B2", "M", False, False, False, True, 1, False),
        ("B3", None, False, False, False, None, None, None),
        ("B4", None, False, True, True, True, 0, True),
    ]


def test_tags_to_retrieve_worked_example(spark, tables):
    root = tables(**WORKED)
    full = sorted((r.band_number, r.tag_id) for r in jobs.tags_to_retrieve(spark, root).collect())
    assert full == [("B1", "T2"), ("B1", "T2"), ("B4", None)]
    distinct = [(r.band_number, r.tag_id) for r in jobs.tags_to_retrieve_distinct(spark, root).collect()]
    assert distinct == [("B1", "T2"), ("B4", None)]


ODD = dict(
    banding=[
        band("9999-99999", "M", "Y"),
        band("9999-99999", "F", "N", tests="FTA"),
        band("9999-99999", "F", "N", tests="FTA"),
        band(None, "M", "Y"),
        band("", "F", None, "Y"),
        band("0001-00001 ", "F", " Y", tests="FTA "),
        band("0001-00001", "M", "Yes", "y", "fta"),
        band("0001-00001", "", "Y", species="razo", year=2024),
        band("0002-00002", "M", "Y"),
    ],
    sex_results=[
        sexr("0001-00001", "F", "L1"),
        sexr("0001-00001", "M", "L2"),
        sexr("0001-00001 ", "F", "L3"),
        sexr(None, "F", "L4"),
        sexr("", "m", "L5"),
        sexr("0003-00003", "f", "L6"),
    ],
    tagging=[
        tag("0001-00001", "T1", "L "),
        tag("0001-00001", "T1", "l"),
        tag("0001-00001", "T2", None),
        tag("0001-00001", "T2", None),
        tag("0002-00002", None, ""),
        tag("0002-00002", "", "12:00"),
        tag(None, "T5", None),
        tag("", "T5", ""),
        tag("7777-77777", "T1", ""),
    ],
)

REGISTRY_SQL = {
    "core_bird_table": registry_sql.CORE_BIRD_TABLE_SQL,
    "core_bird_table_distinct": registry_sql.CORE_BIRD_TABLE_DISTINCT_SQL,
    "tags_to_retrieve": registry_sql.TAGS_TO_RETRIEVE_SQL,
    "tags_to_retrieve_distinct": registry_sql.TAGS_TO_RETRIEVE_DISTINCT_SQL,
    "resolve_sex": registry_sql.RESOLVE_SEX_SQL,
    "sample_summary": registry_sql.SAMPLE_SUMMARY_SQL,
    "tag_summary": registry_sql.TAG_SUMMARY_SQL,
    "tag_status": registry_sql.TAG_STATUS_SQL,
    "birds_needing_sex_results": registry_sql.BIRDS_NEEDING_SEX_RESULTS_SQL,
    "sex_result_conflicts": registry_sql.SEX_RESULT_CONFLICTS_SQL,
    "field_vs_lab_sex": registry_sql.FIELD_VS_LAB_SEX_SQL,
    "orphan_deployments": registry_sql.ORPHAN_DEPLOYMENTS_SQL,
    "orphan_sex_results": registry_sql.ORPHAN_SEX_RESULTS_SQL,
    "tag_redeployments": registry_sql.TAG_REDEPLOYMENTS_SQL,
    "tag_outcomes": registry_sql.TAG_OUTCOMES_SQL,
    "open_tags_by_colony": registry_sql.OPEN_TAGS_BY_COLONY_SQL,
    "late_entries": registry_sql.LATE_ENTRIES_SQL,
    "sampling_coverage_by_year": registry_sql.SAMPLING_COVERAGE_BY_YEAR_SQL,
}


def test_registry_jobs_match_reference_sql_on_odd_rows(spark, tables):
    root = tables(**ODD)
    for name, sql in REGISTRY_SQL.items():
        assert diff(getattr(jobs, name)(spark, root), root, sql) is None, name


def test_odd_rows_semantics(spark, tables):
    root = tables(**ODD)
    core = jobs.core_bird_table(spark, root).collect()
    by_band = {}
    for r in core:
        by_band.setdefault(r.band_number, []).append(r)
    # Null and blank rings form one group for the flags and match no lab result or logger.
    nulls = by_band[None]
    assert len(nulls) == 2 and all(r.blood_collected and r.feather_collected and r.sex is None and r.tagged is None for r in nulls)
    # A ring with a trailing space is a different ring; ' Y' and 'FTA ' do not count.
    spaced = by_band["0001-00001 "]
    assert [(r.sex, r.blood_collected, r.fta_test, r.tagged) for r in spaced] == [("F", False, False, None)]
    # Two lab results multiply the handling rows; 'L ' and 'l' close a logger, null leaves it open.
    ring = by_band["0001-00001"]
    assert len(ring) == 4 and {r.sex for r in ring} == {"F", "M"}
    assert all(r.n_tags == 2 and r.tag_retrieval_needed for r in ring)
    status = {r.band_number: r.tag_retrieval_needed for r in jobs.tag_status(spark, root).collect()}
    assert status["0002-00002"] is True and status[None] is True
    outcomes = {(r.tag_model): (r.n_open, r.n_lost, r.n_presumed, r.n_retrieved) for r in jobs.tag_outcomes(spark, root).collect()}
    assert outcomes["GPS-X"] == (5, 0, 0, 3)


def test_ingest_quarantines_rows_without_a_band(spark, tables, tmp_path):
    root = tables(**ODD)
    out = str(tmp_path / "ingest")
    clean = jobs.banding_ingest(spark, root, out)
    quarantine = spark.read.parquet(f"{out}/part=quarantine")
    assert clean.count() + quarantine.count() == len(ODD["banding"])
    assert {r.quarantine_reason for r in quarantine.collect()} == {"null band_number", "blank band_number"}
    assert clean.where("species = ''").count() == 0
    assert diff(clean, root, registry_sql.BANDING_INGEST_SQL) is None
    t_out = str(tmp_path / "tag_ingest")
    tclean = jobs.tagging_ingest(spark, root, t_out)
    assert tclean.columns[0] == "band_number"
    assert tclean.count() + spark.read.parquet(f"{t_out}/part=quarantine").count() == len(ODD["tagging"])
    assert diff(tclean, root, registry_sql.TAGGING_INGEST_SQL) is None


def test_retrieval_list_is_sorted_by_band(spark, tables):
    root = tables(**ODD)
    bands = [r.band_number for r in jobs.tags_to_retrieve_distinct(spark, root).collect()]
    assert bands == sorted(bands)
