"""How jobs deal out their rows: no task may hold more the larger a log grows."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from fieldmark import jobs
from fieldmark.operators.summaries import repeated_rows
from fieldmark.plans.registry.core import CORE_COLUMNS
from fieldmark.plans.registry.revisions import registry_changes


@pytest.fixture
def plan(spark):
    """The plan that Spark makes where no table is small enough to be broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explained(df):
        with redirect_stdout(io.StringIO()) as out:
            df.explain()
        return out.getvalue()

    yield explained
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_masses_stay_where_they_are_when_medians_join_them(spark, tables, plan):
    found = plan(jobs.mass_typo_audit(spark, tables(banding=[("a", "RAZO")])))
    assert "BroadcastHashJoin" in found and "SortMergeJoin" not in found


def test_handlings_are_not_sorted_for_their_lab_sex(spark, tables, plan):
    found = plan(jobs.resolve_sex(spark, tables(banding=[("a", "RAZO")], sex_results=[("a", "RAZO")], tagging=[])))
    assert "ShuffledHashJoin" in found and "Sort " not in found


def test_handlings_without_mass_join_medians_unsorted(spark, tables, plan):
    found = plan(jobs.morphometric_summary(spark, tables(banding=[("a", "RAZO")])))
    assert "BroadcastHashJoin" in found and "SortMergeJoin" not in found


def test_rows_are_dealt_out_before_copies_are_counted(spark, plan):
    found = plan(repeated_rows(spark.range(3).select("id", F.col("id").alias("other")), "numbers"))
    assert "HashAggregate" not in found.rsplit("Exchange hashpartitioning(id", 1)[1]


def test_handlings_are_dealt_out_before_copies_are_dropped(spark, tables, plan):
    found = plan(jobs.field_trips(spark, tables(banding=[("a", "RAZO")])))
    scans = found.split("Exchange hashpartitioning(band_number")[1:]
    assert scans and all("HashAggregate" not in s.split("FileScan")[0] for s in scans)


def test_only_birds_whose_rows_differ_are_compared_by_column(spark, plan):
    birds = spark.createDataFrame([], ", ".join(f"{c} string" for c in CORE_COLUMNS))
    found = plan(registry_changes(birds, birds))
    assert "Join" in found.split("Generate inline")[1] and "ObjectHashAggregate" not in found
