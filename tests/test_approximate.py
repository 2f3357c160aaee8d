"""Approximate jobs checked against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from fieldmark import jobs


def test_distinct_birds_within_five_percent(spark, data_dir):
    for snap in ("odd", "sf0.01"):
        root = f"{data_dir}/{snap}"
        banding = spark.read.parquet(f"{root}/banding.parquet").where("band_number IS NOT NULL AND band_number <> ''")
        exact = {
            (r.colony, r.year): (r.n, r.rows)
            for r in banding.groupBy("colony", "year").agg(F.count_distinct("band_number").alias("n"), F.count("*").alias("rows")).collect()
        }
        approx = {(r.colony, r.year): (r.n_birds_approx, r.n_rows) for r in jobs.distinct_birds_approx(spark, root).collect()}
        assert approx.keys() == exact.keys()
        for k, (n, rows) in exact.items():
            assert approx[k][1] == rows
            assert abs(approx[k][0] - n) <= 0.05 * n, k


def test_hatch_quantiles_within_rank_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    hatch = [r for r in jobs.hatch_estimate(spark, root).collect() if r.hatch_date is not None]
    groups = {}
    for r in hatch:
        groups.setdefault((r.year, r.plot), []).append(r.hatch_date)
    got = {(r.year, r.plot): r for r in jobs.hatch_date_quantiles(spark, root).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n_nests == n and row.p10 <= row.p50 <= row.p90
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1, (key, q)
