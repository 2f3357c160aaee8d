"""Nest reviews, survival, sexing and registry changes on small made-up logs, against hand-worked or brute-force results."""

import datetime as dt
import math
import random

import pytest

from fieldmark import jobs
from fieldmark.plans.registry.revisions import registry_changes
from tests.test_nests import sheet_rows

BANDING = ["band_number", "species", "prefix", "suffix", "year", "handling_date", "colony", "burrow_id", "capture_type", "age_class", "sex", "mass_g", "wing_mm"]


def handling(**values):
    return tuple(values.get(c) for c in BANDING)


def test_contradictions_name_both_days(spark, tables):
    nests = {
        "dead": "170:E 174:X 180:D",
        "egg": "170:D 174:E 178:Ep 180:D",
        "gap": "170:D 174:N 176:N 178:D 180:D",
        "fine": "170:E 174:D 180:X",
        "never": "170:N 174:E",
    }
    root = tables(nest_sheet=sheet_rows(nests))
    found = {(r.nest_id, r.problem, r.day, r.other_day) for r in jobs.nest_contradictions(spark, root).collect()}
    assert found == {
        ("dead", "chick_after_death", 174, 180),
        ("egg", "egg_after_chick", 170, 174),
        ("egg", "pip_after_chick", 170, 178),
        ("gap", "empty_between_chicks", 174, 178),
    }


def test_daily_survival_is_most_likely(spark, tables):
    nests = {"a": "170:E 174:E 180:N", "b": "170:E 174:E 180:D 184:N", "c": "170:E 180:X", "d": "174:D 180:D", "e": "170:E 174:U 180:Ep"}
    root = tables(nest_sheet=sheet_rows(nests))
    rows = {r.stage: r for r in jobs.daily_nest_survival(spark, root).collect()}
    assert (rows["chick"].n_intervals, rows["chick"].n_failures, rows["chick"].exposure_days, rows["chick"].daily_survival) == (1, 0, 6, 1.0)
    egg = rows["egg"]
    assert (egg.n_intervals, egg.n_failures, egg.exposure_days) == (6, 2, 40)
    survived, failed = [4, 4, 6, 10], [6, 10]
    fit = lambda s: sum(t * math.log(s) for t in survived) + sum(math.log(1 - s**t) for t in failed)
    assert fit(egg.daily_survival) >= max(fit(i / 10000) for i in range(1, 10000))


def test_daily_survival_where_every_interval_fails(spark, tables):
    root = tables(nest_sheet=sheet_rows({"a": "170:E 174:N"}))
    assert [tuple(r)[3:] for r in jobs.daily_nest_survival(spark, root).collect()] == [(1, 1, 4, 0.0)]


def _history_log_likelihood(histories, last, s, p):
    """Bird by bird, from the definition of a capture history."""
    total = 0.0
    for years in histories:
        for a, b in zip(years, years[1:]):
            total += math.log(s ** (b - a) * (1 - p) ** (b - a - 1) * p)
        never = 1.0
        for _ in range(last - years[-1]):
            never = 1 - s + s * (1 - p) * never
        total += math.log(never)
    return total


def test_adult_survival_is_most_likely(spark, tables):
    rng = random.Random(3)
    histories = []
    for _ in range(300):
        year = rng.randint(2015, 2020)
        seen = [year]
        while year < 2021 and rng.random() < 0.8:
            year += 1
            if rng.random() < 0.6:
                seen.append(year)
        histories.append(seen)
    histories.append([2021])
    rows = [handling(band_number=f"b{i}", species=" razo", year=y, age_class="Adult") for i, h in enumerate(histories) for y in h]
    once = [handling(band_number=f"x{i}", species="ATPU", year=2020, age_class="Adult") for i in range(3)]
    left_out = [
        handling(band_number="9999-99999", species="RAZO", year=2030, age_class="Adult"),
        handling(band_number="b0", species="COMU", year=2019, age_class="Chick"),
        handling(band_number="two", species="COMU", year=2019, age_class="Adult"),
        handling(band_number="two", species="RAZO", year=2020, age_class="Adult"),
    ]
    out = {r.species: r for r in jobs.adult_survival(spark, tables(banding=rows + rows[:9] + once + left_out)).collect()}
    assert set(out) == {"RAZO", "ATPU"}
    razo = out["RAZO"]
    assert (razo.n_birds, razo.n_recaptures) == (301, sum(len(h) - 1 for h in histories))
    assert razo.log_likelihood == pytest.approx(_history_log_likelihood(histories, 2021, razo.survival, razo.recapture), abs=1e-6)
    grid = [i / 50 for i in range(1, 50)]
    assert razo.log_likelihood >= max(_history_log_likelihood(histories, 2021, s, p) for s in grid for p in grid)
    assert (out["ATPU"].n_recaptures, out["ATPU"].log_likelihood) == (0, 0.0)


def test_sex_from_measurements_learns_from_tested_birds(spark, tables):
    rng = random.Random(5)
    rows, tested = [], []
    for i in range(400):
        female = i % 2 == 0
        mass = rng.gauss(600 if female else 760, 25)
        rows += [handling(band_number=f"b{i}", species="RAZO", year=2020, mass_g=mass * k, wing_mm=200.0) for k in (1, 1.01)]
        if i < 300:
            tested.append((f"b{i}", "RAZO", None, None, "F" if female else "M"))
    tested += [("b0", "RAZO", None, None, "M"), ("b2", "RAZO", None, None, "f")]
    rows.append(handling(band_number="light", species="RAZO", year=2020, mass_g=None, wing_mm=200.0))
    root = tables(banding=rows + rows[:50], sex_results=tested)
    out = {r.band_number: r for r in jobs.sex_from_measurements(spark, root).collect()}
    assert set(out) == {"b0", *[f"b{i}" for i in range(300, 400)]}
    assert {r.n_measured for r in out.values()} == {2}
    right = sum(r.predicted_sex == ("F" if int(b[1:]) % 2 == 0 else "M") for b, r in out.items())
    assert right >= 95
    assert {r.holdout_accuracy for r in out.values()}.pop() > 0.95


@pytest.mark.parametrize("seed", range(3))
def test_measurements_without_a_signal_do_no_harm(spark, tables, seed):
    rng = random.Random(seed)
    rows = [handling(band_number=f"b{i}", species=rng.choice(["RAZO", "ATPU", "COMU"]), year=2020, mass_g=rng.gauss(600, 60), wing_mm=rng.gauss(200, 9)) for i in range(3000)]
    tested = [(f"b{i}", "RAZO", None, None, rng.choice("MF")) for i in range(2900)]
    root = tables(banding=rows, sex_results=tested)
    (accuracy,) = {r.holdout_accuracy for r in jobs.sex_from_measurements(spark, root).collect()}
    females = sum(t[4] == "F" for t in tested) / len(tested)
    commoner = max(females, 1 - females)
    assert accuracy >= commoner - 3 * math.sqrt(commoner * (1 - commoner) / len(tested))


def test_sex_is_unknown_without_tested_birds(spark, tables):
    root = tables(banding=[handling(band_number="a", species="RAZO", mass_g=600.0, wing_mm=200.0)], sex_results=[])
    assert [tuple(r) for r in jobs.sex_from_measurements(spark, root).collect()] == [("a", 1, None, None, None)]


def test_registry_changes(spark):
    schema = "species string, band_number string, prefix string, suffix string, sex string, blood_collected boolean, feather_collected boolean, fta_test boolean, tagged boolean, n_tags bigint, tag_retrieval_needed boolean"

    def table(*birds):
        return spark.createDataFrame([("RAZO", band, prefix, "1", sex, False, False, False, None, None, None) for band, prefix, sex in birds], schema)

    earlier = table(("same", "a", "M"), ("same", "a", "M"), ("gone", "a", "M"), ("sexed", "a", None), ("pairs", "a", "M"), ("pairs", "b", "F"), (None, "a", "M"))
    later = table(("same", "a", "M"), ("new", "a", "M"), ("sexed", "a", "F"), ("pairs", "a", "F"), ("pairs", "b", "M"))
    assert {tuple(map(str, r)) for r in registry_changes(earlier, later).collect()} == {
        ("gone", "removed", "[]"),
        ("new", "added", "[]"),
        ("sexed", "changed", "['sex']"),
        ("pairs", "changed", "[]"),
    }
    assert registry_changes(later, later).count() == 0
    earlier = table(("split", "a", "M"), ("split", "b", "M"), ("swap", None, None), ("swap", "b", "M"), ("both", None, "M"))
    later = table(("split", "a", "M"), ("split", "b", None), ("split", "b", None), ("swap", "b", None), ("swap", None, "M"), ("both", "a", None))
    assert {tuple(map(str, r)) for r in registry_changes(earlier, later).collect()} == {
        ("split", "changed", "['sex']"),
        ("swap", "changed", "[]"),
        ("both", "changed", "['prefix', 'sex']"),
    }
    assert {r.change for r in registry_changes(earlier.limit(0), later).collect()} == {"added"}


def test_last_sighting_counts_only_later_days(spark, tables):
    day = lambda d: dt.date(2020, 7, d)
    banding = [
        handling(band_number="a", handling_date=day(d), colony=c, burrow_id=b)
        for d, c, b in [(1, "X", "1"), (5, "X", "1"), (9, "Z", "2"), (9, "Y", ""), (9, "Y", None)]
    ]
    tag = lambda band, deployed, back: (band, "RAZO", None, None, 2020, None, None, None, "t", None, deployed, None, None, None, back)
    root = tables(banding=banding, tagging=[tag("a", day(1), ""), tag("a", day(9), None), tag("a", None, None), tag("b", day(1), None), tag("a", day(2), "L")])
    assert {(r.band_number, r.deploy_date, r.n_days_handled, r.last_seen, *r.colonies, *r.burrows) for r in jobs.open_tag_last_sighting(spark, root).collect()} == {
        ("a", day(1), 2, day(9), "Y", "Z", "2"),
        ("a", day(9), 0, None),
        ("a", None, 0, None),
        ("b", day(1), 0, None),
    }


def test_crossings_do_not_depend_on_the_order_of_equal_events(spark):
    from fieldmark.plans.events.timeline import event_first_crossing

    now = dt.datetime(2024, 1, 1, 12)
    rows = [(7, now, 1, v) for v in (300.0, 10.0, 200.0)] + [(8, now, 1, 5.0)]
    for order in (rows, rows[::-1]):
        events = spark.createDataFrame(order, "event_id long, ts timestamp, user_id long, value double").coalesce(1)
        assert [tuple(r)[3:] for r in event_first_crossing(events).collect()] == [(10.0, 300.0)]
