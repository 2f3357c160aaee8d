"""Linked rings, nest courses, growth curves and logger histories on small made-up logs, against brute-force results."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from fieldmark import jobs
from tests.test_nests import sheet_rows, weighing
from tests.test_reviews import handling

STATES = {"E": "egg", "D": "chick", "X": "dead", "N": "empty"}


def test_unread_rings_go_to_the_likeliest_bird_of_the_burrow(spark, tables):
    here = dict(colony="X", age_class="Adult", year=2020)
    rows = []
    for i in range(40):  # birds that differ in species and wing, each caught three times
        traits = dict(species="RAZO" if i % 2 else "ATPU", sex="F" if i % 3 else "M", wing_mm=150.0 + 10 * (i % 7))
        rows += [handling(band_number=f"b{i}", burrow_id=f"k{i // 2}", handling_date=dt.date(2020, 7, d), **traits, **here) for d in (1, 2, 3)]
    unread = handling(band_number=" 9999-99999 ", burrow_id="k3", species=" atpu", sex="M", wing_mm=215.0, handling_date=dt.date(2020, 8, 1), **here)
    nobody = handling(band_number="9999-99999", burrow_id="k99", species="ATPU", **here)
    blank = handling(band_number="9999-99999", burrow_id="", species="ATPU", **here)
    out = jobs.unread_ring_matches(spark, tables(banding=[*rows, unread, unread, nobody, blank])).collect()
    assert [(r.band_number, r.species, r.burrow_id) for r in out] == [("b6", " atpu", "k3")] and 0.5 < out[0].p_match < 1


def test_growth_curves_recover_known_ones_and_have_the_least_error(spark, tables):
    rng = np.random.default_rng(2)
    curve = lambda t, w, r, m: w / (1 + np.exp(-r * (t - m)))
    nests = {f"n{i}": "160:E 170:D 200:N" for i in range(20)}  # hatched on day 165
    day = lambda t: (dt.date(2023, 1, 1) + dt.timedelta(days=164 + int(t))).strftime("%m/%d/%y")
    weighings, t = [], 0
    for i in range(20):
        for t in range(0, 30, 2):
            weighings.append((f"n{i}", t, float(curve(t, 230, 0.25, 9) + rng.normal(0, 3))))
    rows = [weighing(n, nest, day(t), w) for n, (nest, t, w) in enumerate([*weighings, ("n1", 10, 1300.0)])]
    (row,) = jobs.chick_growth_curves(spark, tables(nest_sheet=sheet_rows(nests), chick_weights=rows)).collect()
    assert row.n_weighings == len(weighings)
    assert (row.final_weight, row.rate, row.midpoint) == pytest.approx((230, 0.25, 9), rel=0.03)
    ages, weights = (np.array([w[i] for w in weighings]) for i in (1, 2))
    error = lambda *p: float(np.sqrt(np.mean((curve(ages, *p) - weights) ** 2)))
    assert row.rmse == pytest.approx(error(row.final_weight, row.rate, row.midpoint), rel=1e-6)
    near = [(row.final_weight + a, row.rate + b, row.midpoint + c) for a in (-1, 0, 1) for b in (-0.01, 0, 0.01) for c in (-0.3, 0, 0.3)]
    assert row.rmse <= min(error(*p) for p in near) * 1.000001


def test_return_ranges_follow_the_spread_between_birds(spark, tables):
    rng = random.Random(7)
    rows = []
    for i in range(900):
        seen = [y for y in range(2015, 2022) if rng.random() < (0.6 if i % 2 else 0.2)] or [2015]
        rows += [handling(band_number=f"b{i}", species="RAZO", year=y, age_class="Adult") for y in seen]
    rows.append(handling(band_number="last", species="COMU", year=2022, age_class="Adult"))
    root = tables(banding=rows + rows[:50], tagging=[])
    (row,) = jobs.return_rate_ranges(spark, root).collect()
    years = {}
    for r in rows[:-1]:
        years.setdefault(r[0], set()).add(r[4])
    kinds = [(sum(y < max(ys) for y in ys), len(ys)) for ys in years.values()]
    r, n = (sum(k[i] for k in kinds) for i in (0, 1))
    share = r / n
    e = math.sqrt(sum((a - share * b) ** 2 for a, b in kinds)) / n
    assert (row.n_birds, row.n_bird_years) == (900, n) and row.return_share == pytest.approx(share)
    assert abs(row.low - (share - 1.96 * e)) < 0.2 * e and abs(row.high - (share + 1.96 * e)) < 0.2 * e
    assert [*jobs.return_rate_ranges(spark, root).collect()] == [row]


def test_overlaps_meet_across_years(spark, tables):
    day = dt.date
    tag = lambda band, start, end, tag_id="t": (band, "RAZO", None, None, 2020, None, None, None, tag_id, None, start, None, None, end, None)
    deployments = [
        tag("a", day(2015, 7, 1), None),
        tag("b", day(2018, 7, 1), day(2019, 7, 1)),
        tag("c", day(2019, 7, 1), day(2019, 8, 1)),
        tag("d", day(2019, 7, 5), day(2019, 7, 2)),
        tag("a", day(2018, 7, 1), day(2018, 8, 1)),
        tag("b", day(2018, 7, 1), None, ""),
    ]
    out = jobs.logger_overlaps(spark, tables(tagging=[*deployments, deployments[0]])).collect()
    assert Counter((r.band_number, r.other_band, r.other_deploy.year, r.overlap_days) for r in out) == Counter(
        [("a", "b", 2018, 365), ("a", "c", 2019, 31), ("a", "b", 2018, 31)]
    )
