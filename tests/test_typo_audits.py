"""Ten-fold entry slips in masses and chick weights, and morphometrics and growth rates without them:
worked examples with odd rows, and the snapshots against an exact brute force."""

import math

import duckdb
from pyspark.sql import functions as F

from fieldmark import jobs
from fieldmark.plans.nests.nest_sql import CLEAN_WEIGHTS_SQL
from fieldmark.operators.summaries import scale_slip_flags

CUT = math.sqrt(10)


def test_slip_flags_on_built_rows(spark):
    rows = [
        ("a", 10.0), ("a", 11.0), ("a", 12.0), ("a", 120.0),  # median 12: 120 is a slip
        ("a", 37.9), ("a", None),  # 37.9 < sqrt(10) * 12 = 37.95: kept; no value: left out
        (None, 5.0), (None, 5.0), (None, 50.0),  # null group keys form one group
        ("z", 0.0), ("z", 0.0), ("z", 9.0),  # median 0: no reference, nothing flagged
        ("solo", 900.0),  # a lone value is its own median
    ]
    df = spark.createDataFrame(rows, "g string, v double")
    out = scale_slip_flags(df, ["g"], "v").collect()
    assert len(out) == len(rows) - 1
    got = {(r.g, r.v): (r.slip, r.reference, r.suggested) for r in out}
    assert got[("a", 120.0)] == (True, 12.0, 12.0)
    assert got[("a", 37.9)][0] is False
    assert got[(None, 50.0)][0] is True and got[(None, 5.0)][0] is False
    assert not got[("z", 9.0)][0]
    assert not got[("solo", 900.0)][0]


def test_slip_flags_can_keep_rows_without_a_value(spark):
    rows = [("a", 10.0, 1), ("a", 11.0, 2), ("a", 110.0, 3), ("a", None, 4), ("b", None, 5), (None, None, 6)]
    df = spark.createDataFrame(rows, "g string, v double, id int")
    got = {r.id: (r.slip, r.reference) for r in scale_slip_flags(df, ["g"], "v", keep_missing=True).collect()}
    assert got == {1: (False, 11.0), 2: (False, 11.0), 3: (True, 11.0), 4: (False, 11.0), 5: (False, None), 6: (False, None)}


def test_mass_typos_share_a_median_across_spellings(spark, tables):
    root = tables(
        banding=[
            ("R1", "RAZO", None, None, 2020, None, "MAIN", None, None, None, None, 700.0),
            ("R2", "razo", None, None, 2020, None, "MAIN", None, None, None, None, 690.0),
            ("R3", " RAZO", None, None, 2021, None, "MAIN", None, None, None, None, 7100.0),
            ("9999-99999", "RAZO", None, None, 2021, None, "MAIN", None, None, None, None, 720.0),
            ("9999-99999", "razo", None, None, 2021, None, "MAIN", None, None, None, None, 6900.0),
            ("C1", "COMU", None, None, 2020, None, "MAIN", None, None, None, None, 950.0),
            ("C1", "COMU", None, None, 2020, None, "MAIN", None, None, None, None, None),
            (None, None, None, None, None, None, None, None, None, None, None, 800.0),
        ]
    )
    got = sorted((r.band_number, r.species_code, r.mass_g, r.median_mass_g) for r in jobs.mass_typo_audit(spark, root).collect())
    assert got == [("9999-99999", "RAZO", 6900.0, 720.0), ("R3", "RAZO", 7100.0, 720.0)]


def test_chick_weight_typos_and_faked_crossings(spark, tables):
    # Season median: RAZO 2020 over 30, 160, 170, 180, 190, 210, 600, 1900 is 180,
    # so the cut is sqrt(10) * 180 = 569 g.
    root = tables(
        chick_weights=[
            (1, 2020, "RAZO", "n1", "MAIN", "A", "7/1/20", 30.0),
            (2, 2020, "RAZO", "n1", "MAIN", "A", "7/5/20", 600.0),  # slip, no genuine 195 g in n1
            (3, 2020, "RAZO", "n2", "MAIN", "A", "7/1/20", 180.0),
            (4, 2020, "RAZO", "n2", "MAIN", "B", "7/9/20", 210.0),  # genuine crossing in n2
            (5, 2020, "RAZO", "n2", "MAIN", "A", "7/9/20", 1900.0),  # slip, but n2 crossed anyway
            (6, 2020, "RAZO", None, "MAIN", None, "7/2/20", 170.0),
            (7, 2020, "RAZO", None, "MAIN", None, "7/3/20", 190.0),
            (8, 2020, " razo", "n3", "MAIN", None, "7/4/20", 160.0),  # joins the RAZO median
            (9, 2020, "RAZO", "n3", "MAIN", None, None, None),
            (10, 2019, "RAZO", None, "MAIN", None, "7/1/19", 5000.0),  # excluded cohort
        ]
    )
    got = {r.row_seq: r for r in jobs.chick_weight_typos(spark, root).collect()}
    assert sorted(got) == [2, 5]
    assert got[2].fakes_crossing is True and got[2].median_weight == 180.0
    assert got[2].suggested_weight == 60.0
    assert got[5].fakes_crossing is False


def test_hatchling_slips_are_found_beside_heavy_fledglings(spark, tables):
    hatchlings = [(i, 2020, "RAZO", f"n{i}", "MAIN", "A", "7/2/20", 50.0 + i) for i in range(5)]
    fledglings = [(i, 2020, "RAZO", f"n{i}", "MAIN", "A", "8/5/20", 240.0 + i) for i in range(10, 30)]
    root = tables(chick_weights=[*hatchlings, *fledglings, (90, 2020, "RAZO", "n1", "MAIN", "A", "7/3/20", 540.0)])
    assert [(r.row_seq, r.suggested_weight, r.fakes_crossing) for r in jobs.chick_weight_typos(spark, root).collect()] == [(90, 54.0, True)]


def _brute_counts(root):
    con = duckdb.connect()
    con.execute(f"create view chick_weights as select * from '{root}/chick_weights.parquet'")
    mass = con.execute(
        f"""with b as (select *, upper(trim(species)) sc from '{root}/banding.parquet' where mass_g is not null),
        r as (select sc, quantile_disc(mass_g, 0.5) med from b group by sc)
        select b.band_number, b.mass_g, b.mass_g / r.med from b join r on b.sc is not distinct from r.sc where r.med > 0"""
    ).fetchall()
    weights = con.execute(
        f"""with b as (select *, upper(trim(species)) sc, doy // 14 as part from ({CLEAN_WEIGHTS_SQL}) where chick_weight is not null),
        r as (select year, sc, part, quantile_disc(chick_weight, 0.5) med from b group by all)
        select b.row_seq, b.chick_weight / r.med from b join r on b.sc is not distinct from r.sc and b.year is not distinct from r.year
          and b.part is not distinct from r.part
        where r.med > 0"""
    ).fetchall()
    return mass, weights


def test_snapshots_match_exact_medians_away_from_the_cut(spark, data_dir):
    for snap in ("odd", "sf0.01"):
        root = f"{data_dir}/{snap}"
        mass, weights = _brute_counts(root)
        got_mass = {(r.band_number, r.mass_g) for r in jobs.mass_typo_audit(spark, root).collect()}
        sure = {(b, m) for b, m, ratio in mass if ratio >= CUT * 1.02}
        unsure = {(b, m) for b, m, ratio in mass if CUT / 1.02 < ratio < CUT * 1.02}
        assert sure <= got_mass and got_mass - sure <= unsure, snap
        got_w = {r.row_seq for r in jobs.chick_weight_typos(spark, root).collect()}
        sure_w = {s for s, ratio in weights if ratio >= CUT * 1.02}
        unsure_w = {s for s, ratio in weights if CUT / 1.02 < ratio < CUT * 1.02}
        assert sure_w <= got_w and got_w - sure_w <= unsure_w, snap


def test_faked_crossing_agrees_with_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    typos = jobs.chick_weight_typos(spark, root)
    slips = {r.row_seq for r in typos.collect()}
    clean = jobs.clean_weights(spark, root).where(F.col("chick_weight").isNotNull()).collect()
    key = lambda r: (r.year, r.species, r.nest_id, r.plot)
    genuine = {key(r) for r in clean if r.row_seq not in slips and r.chick_weight >= 195.0}
    expected = {r.row_seq: r.chick_weight >= 195.0 and key(r) not in genuine for r in clean if r.row_seq in slips}
    assert {r.row_seq: r.fakes_crossing for r in typos.collect()} == expected


def test_morphometric_summary_leaves_out_mass_slips(spark, tables):
    root = tables(
        banding=[
            ("R1", "RAZO", None, None, 2020, None, "MAIN", None, None, "Adult", None, 700.0, 200.0),
            ("R1", "razo", None, None, 2020, None, "MAIN", None, None, "Adult", None, 720.0, None),
            ("R2", "RAZO", None, None, 2020, None, "MAIN", None, None, "Adult", None, 7000.0, 210.0),  # slip
            ("R3", "RAZO", None, None, 2020, None, "MAIN", None, None, "", None, None, 190.0),
            ("R4", "RAZO", None, None, 2021, None, "MAIN", None, None, "Adult", None, 680.0, None),
            (None, "RAZO", None, None, 2020, None, "MAIN", None, None, "Adult", None, None, None),
        ]
    )
    got = {(r.species_code, r.age_class, r.year): r for r in jobs.morphometric_summary(spark, root).collect()}
    assert sorted(got, key=repr) == sorted([("RAZO", "Adult", 2020), ("RAZO", None, 2020), ("RAZO", "Adult", 2021)], key=repr)
    a = got[("RAZO", "Adult", 2020)]
    assert (a.n_handlings, a.n_birds, a.n_mass, a.n_mass_slips, a.n_wing) == (4, 2, 2, 1, 2)
    assert (a.mean_mass_g, a.min_mass_g, a.max_mass_g) == (710.0, 700.0, 720.0)
    assert a.mean_wing_mm == 205.0 and a.max_wing_mm == 210.0
    blank_age = got[("RAZO", None, 2020)]
    assert (blank_age.n_mass, blank_age.mean_mass_g, blank_age.n_wing) == (0, None, 1)
    assert got[("RAZO", "Adult", 2021)].sd_mass_g is None


def test_morphometric_summary_matches_exact_medians(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    rows = con.execute(
        f"""with b as (select *, upper(trim(species)) sc, nullif(age_class, '') ac from '{root}/banding.parquet'),
        r as (select sc, quantile_disc(mass_g, 0.5) med from b where mass_g is not null group by sc),
        f as (select b.*, coalesce(r.med > 0 and b.mass_g >= sqrt(10) * r.med, false) slip,
                     coalesce(abs(b.mass_g / r.med / sqrt(10) - 1) < 0.02, false) near
              from b left join r on b.sc is not distinct from r.sc)
        select sc, ac, year, count(*), count(distinct nullif(band_number, '')),
               count(case when not slip then mass_g end), count_if(slip),
               avg(case when not slip then mass_g end), stddev_samp(case when not slip then mass_g end),
               avg(wing_mm), bool_or(near)
        from f group by all"""
    ).fetchall()
    got = {(r.species_code, r.age_class, r.year): r for r in jobs.morphometric_summary(spark, root).collect()}
    assert set(got) == {(sc, ac, y) for sc, ac, y, *_ in rows}
    for sc, ac, y, n, birds, n_mass, slips, mean, sd, wing, near in rows:
        if near:
            continue
        g = got[(sc, ac, y)]
        assert (g.n_handlings, g.n_birds, g.n_mass, g.n_mass_slips) == (n, birds, n_mass, slips)
        for a, b in ((g.mean_mass_g, mean), (g.sd_mass_g, sd), (g.mean_wing_mm, wing)):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_chick_growth_rates_without_slips(spark, tables):
    # Season median over 100, 120, 140, 160, 180, 1600 is 140; 1600 is a slip.
    root = tables(
        chick_weights=[
            (1, 2020, "RAZO", "n1", "MAIN", "A", "7/1/20", 100.0),
            (2, 2020, "RAZO", "n1", "MAIN", "A", "7/3/20", 120.0),
            (3, 2020, "RAZO", "n1", "MAIN", "B", "7/5/20", 140.0),  # chamber ignored: same group
            (4, 2020, "RAZO", "n1", "MAIN", "A", "7/7/20", 1600.0),  # slip, left out
            (5, 2020, "RAZO", "n1", "MAIN", "A", "n/a", 160.0),  # no date: not used
            (6, 2020, "RAZO", None, "MAIN", None, "7/2/20", 180.0),  # one day only: no rate
            (7, 2020, "RAZO", "n2", "MAIN", "A", "7/2/20", None),  # no weight: no row for n2
        ]
    )
    got = {r.nest_id: r for r in jobs.chick_growth_rates(spark, root).collect()}
    assert set(got) == {"n1", None}
    n1 = got["n1"]
    assert (n1.n_weighings, n1.n_slips, n1.peak_weight) == (3, 1, 140.0)
    assert abs(n1.growth_g_per_day - 10.0) < 1e-9 and abs(n1.r2 - 1.0) < 1e-9
    assert got[None].n_weighings == 1 and got[None].growth_g_per_day is None


def test_chick_growth_rates_match_exact_medians(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"create view chick_weights as select * from '{root}/chick_weights.parquet'")
    rows = con.execute(
        f"""with b as (select * from ({CLEAN_WEIGHTS_SQL}) where chick_weight is not null),
        p as (select *, upper(trim(species)) sc, doy // 14 as part from b),
        r as (select year, sc, part, quantile_disc(chick_weight, 0.5) med from p group by all),
        f as (select p.*, coalesce(r.med > 0 and chick_weight >= sqrt(10) * r.med, false) slip,
                 coalesce(abs(chick_weight / r.med / sqrt(10) - 1) < 0.02, false) near
              from p join r on p.year is not distinct from r.year and p.sc is not distinct from r.sc and p.part is not distinct from r.part)
        select year, species, nest_id, plot, count_if(slip), bool_or(near) from f group by all"""
    ).fetchall()
    got = {(r.year, r.species, r.nest_id, r.plot): r for r in jobs.chick_growth_rates(spark, root).collect()}
    assert set(got) == {tuple(r[:4]) for r in rows}
    for year, species, nest_id, plot, slips, near in rows:
        if not near:
            assert got[(year, species, nest_id, plot)].n_slips == slips
    # The rate equals a least-squares fit over the weighings the job used.
    clean = jobs.clean_weights(spark, root).where("chick_weight IS NOT NULL AND doy IS NOT NULL").collect()
    slips = {r.row_seq for r in jobs.chick_weight_typos(spark, root).collect()}
    groups = {}
    for r in clean:
        if r.row_seq not in slips:
            groups.setdefault((r.year, r.species, r.nest_id, r.plot), []).append((float(r.doy), r.chick_weight))
    for key, pts in groups.items():
        g = got[key]
        assert g.n_weighings == len(pts)
        xs = [p[0] for p in pts]
        mx, my = sum(xs) / len(pts), sum(p[1] for p in pts) / len(pts)
        sxx = sum((x - mx) ** 2 for x in xs)
        if sxx == 0:
            assert g.growth_g_per_day is None
        else:
            slope = sum((x - mx) * (y - my) for x, y in pts) / sxx
            assert abs(g.growth_g_per_day - slope) <= 1e-6 * max(1.0, abs(slope)), key
