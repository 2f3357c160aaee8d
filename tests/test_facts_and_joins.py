"""Narrow stream state, joins that can split a hot key, hand-computed audits and small table helpers."""

import datetime as dt
import re

from pyspark.sql import functions as F

from fieldmark import jobs
from fieldmark.operators.clean import drop_by_position, move_first, select_by_position
from fieldmark.operators.joins import attach_summary, left_join_suffixed
from fieldmark.operators.reshape import code_lookup
from fieldmark.plans.registry.core import tags_to_retrieve
from fieldmark.streaming.registry_streams import FACT_KEY, banding_facts, fact_state


def test_handlings_without_a_ring_are_many_narrow_state_rows(spark):
    rows = [(None if i % 2 else "", "RAZO", f"{i:04d}", "1", "Y", None, None) for i in range(500)] * 2
    cols = "band_number string, species string, prefix string, suffix string, blood_sample_taken string, feather_sample_taken string, tests_performed_desc string"
    state = fact_state(banding_facts(spark.createDataFrame(rows, cols)))
    assert not any(f.dataType.typeName() in ("array", "map") for f in state.schema)
    found = state.collect()
    assert len(found) == 501 == len({tuple(r[c] for c in FACT_KEY) for r in found})
    assert [(r.band_number, r.blood, r.feather) for r in found if r.kind == "flags"] == [(None, True, None)]


def join_inputs(df):
    """First operator, below sort, of both sides of the topmost merge join."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: re.search(r"[A-Z]", line).start()
    top = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    sorts = [i for i in range(top + 1, len(lines)) if "Sort [" in lines[i]]
    least = min(depth(lines[i]) for i in sorts)
    return [lines[i + 1].strip(" :+-") for i in sorts if depth(lines[i]) == least]


def test_durations_leave_out_negative_spans(spark, tables):
    def deployment(tag, out, back):
        return ("B1", "RAZO", "1", "2", 2023, "Gull Island", "B7", "F1", tag, "GPS", dt.date(2023, 7, out), "10:00", "07:30", back and dt.date(2023, 7, back), "10:00")

    root = tables(tagging=[deployment("a", 1, 11), deployment("b", 1, 21), deployment("b", 1, 21), deployment("c", 9, 2), deployment("d", 3, None)])
    (r,) = jobs.tag_deployment_durations(spark, root).collect()
    assert (r.n_deployments, r.mean_days, r.min_days, r.max_days, r.n_negative) == (3, 15.0, 10, 20, 1)


def test_return_rates_ignore_the_unreadable_ring(spark, tables):
    rows = [("B1", 2020), ("B1", 2021), ("B1", 2021), ("B2", 2021), ("9999-99999", 2020), ("9999-99999", 2021), ("", 2021), (None, 2021), ("B3", None)]
    root = tables(banding=[(b, "RAZO", None, None, year, None, "MAIN") for b, year in rows])
    found = {r.year: (r.n_birds, r.n_returning, r.share_returning) for r in jobs.return_rates(spark, root).collect()}
    assert found == {2020: (1, 0, 0.0), 2021: (2, 1, 0.5)}


def test_column_and_join_helpers(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "id int, name string, key string")
    assert select_by_position(df, [3, 1]).columns == ["key", "id"]
    assert drop_by_position(df, [2]).columns == ["id", "key"]
    assert move_first(df, ["key"]).columns == ["key", "id", "name"]
    other = spark.createDataFrame([(1, "z")], "id int, name string")
    assert sorted(map(tuple, left_join_suffixed(df, other, ["id"]).select("id", "name_x", "name_y").collect())) == [(1, "a", "z"), (2, "b", None)]
    sums = df.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    assert {r.id: r.n for r in attach_summary(df, sums, ["key"], null_safe=True).collect()} == {1: 1, 2: 1}
    assert {r.id: r.n for r in attach_summary(df, sums, ["key"]).collect()} == {1: None, 2: 1}
    assert sorted(map(tuple, code_lookup(spark, {"egg": ["E", "Ep"], "chick": ["D"]}).collect())) == [("D", "chick"), ("E", "egg"), ("Ep", "egg")]
