"""Nest jobs on hand-built sheets and weighings: worked outcomes, the weight
threshold, sheet ingest with label validation, and reference SQL on odd rows."""

import pytest

from fieldmark import jobs
from fieldmark.plans.nests import nest_sql
from tests.oracle import diff

# Observations as day:code per nest, with the expected hatch day, ages, plumage spans and label.
OUTCOMES = {
    "n1": ("170:E 174:D 180:FE 186:F 190:F 192:N", 195, 172, 16, 22, 1, 5, "Almost certainly successful"),
    "n2": ("170:E 173:D 180:FE 186:F 190:F 192:U", None, 171.5, 17, 22, 1, 5, "Most likely successful"),
    "n3": ("170:E 173:Ep 174:D 180:FE 186:F 190:F 191:U 194:N", 150, 173, 16, 24, 1, 5, "Probably successful"),
    "n4": ("174:D 177:FE 187:FE 189:N", None, None, 13, 15, 11, None, "Decent chance successful"),
    "n5": ("170:E 174:D 177:FE 187:FE", None, 172, 13, None, 11, None, "Possibly successful"),
    "n6": ("170:E 174:D 184:FE 188:FE 190:N", 150, 172, 14, 20, 5, None, "Aspiring Fledger"),
    "n7": ("170:E 174:D 181:FE 188:FE 190:N", None, 172, 14, 20, 8, None, "unclassified_other"),
    "n8": ("170:E 174:D 180:FE 186:FE 188:N", 200, 172, 12, 18, 7, None, "Unsuccessful"),
    "n9": ("170:E 174:D 180:FE 192:F 194:X", None, 172, None, None, 1, 1, "Unsuccessful"),
    "n10": ("170:N 180:N", None, None, None, None, None, None, "Unsuccessful"),
    "n11": ("170:E 176:PFC 190:MFC 192:N", None, None, None, None, 1, 1, "Aspiring Fledger"),
    "n12": ("168:N 170:E 174:D 180:FE 190:F 192:N 196:E", 200, 185, 16, -4, 1, 1, "Almost certainly successful"),
}


def sheet_rows(nests, sheet_id=1, year=2023, species="RAZO", plot="MAIN", chamber="A", nest_type="Control"):
    """A field sheet: label line of visit days, then one line per nest."""
    days = sorted({int(o.split(":")[0]) for obs in nests.values() for o in obs.split()})
    label = (sheet_id, 1, None, None, None, None, None, None, None, *[str(d) for d in days])
    lines = [label]
    for i, (nest, obs) in enumerate(nests.items()):
        cells = dict(o.split(":") for o in obs.split())
        lines.append((sheet_id, i + 2, year, species, plot, nest, chamber, nest_type, None, *[cells.get(str(d)) for d in days]))
    return lines


def weighing(seq, nest, date, weight, year=2023, species="RAZO", plot="MAIN", chamber="A"):
    return (seq, year, species, nest, plot, chamber, date, None if weight is None else float(weight), "AM")


@pytest.fixture
def outcome_root(tables):
    weights = [weighing(i, n, "7/20/23", v[1]) for i, (n, v) in enumerate(OUTCOMES.items()) if v[1] is not None]
    return tables(nest_sheet=sheet_rows({n: v[0] for n, v in OUTCOMES.items()}), chick_weights=weights)


def test_outcome_labels(spark, outcome_root):
    got = {
        r.nest_id: (r.hatch_date, r.c_min_age, r.c_max_age, r.featheremerge, r.feathered, r.nest_success_class)
        for r in jobs.nest_success(spark, outcome_root).collect()
    }
    want = {n: (v[2], v[3], v[4], v[5], v[6], v[7]) for n, v in OUTCOMES.items()}
    assert got == want


def test_departure_after_last_chick(spark, outcome_root):
    ms = {r.nest_id: r for r in jobs.nest_milestones(spark, outcome_root).collect()}
    assert (ms["n3"].n_after_chick, ms["n3"].u_after_chick) == (194, None)
    assert (ms["n2"].n_after_chick, ms["n2"].u_after_chick) == (None, 192)
    assert all(r.n_after_chick is None or r.u_after_chick is None for r in ms.values())


def test_thresholds_change_labels(spark, outcome_root):
    from fieldmark.config import Thresholds

    default = {r.nest_id: r.nest_success_class for r in jobs.classify_with_thresholds(spark, outcome_root).collect()}
    base = {r.nest_id: r.nest_success_class for r in jobs.nest_success(spark, outcome_root).collect()}
    assert default == base
    strict = {
        r.nest_id: r.nest_success_class
        for r in jobs.classify_with_thresholds(spark, outcome_root, Thresholds(min_duration=17, fledge_weight=196)).collect()
    }
    assert strict["n1"] != base["n1"]


WEIGHTS = [
    weighing(1, "w1", "6/29/23", 190.0),
    weighing(2, "w1", "7/1/23", 195.0),
    weighing(3, "w1", "7/3/23", 210.0),
    weighing(4, "w2", "6/29/23", 150.0),
    weighing(5, "w2", "7/1/23", 194.0),
    weighing(6, "w3", " 7/1/23\t", 150.0),
    weighing(7, "w3", "07/01/2023", 200.0),
    weighing(8, "w4", "n/a", 205.0),
    weighing(9, "w4", "7/3/23", 200.0),
    weighing(10, "w5", "7/3/23", None),
    weighing(11, "w6", "2/30/23", 100.0),
    weighing(12, "w6", "7/4/2023x", 100.0),
    weighing(13, None, "7/4/23", 300.0, year=2019),
    weighing(14, "w7", "7/4/23", 300.0, year=2019, species=None),
    weighing(15, "w8", "12/31/69", 300.0, year=None, species="COMU"),
    weighing(16, "w9", "7/4/23", 300.0, year=None),
]


def test_weight_threshold(spark, tables):
    root = tables(chick_weights=WEIGHTS)
    got = {
        r.nest_id: (r.ever_fledged_weight, r.fledge_weight_day, r.fledge_weight_value, r.max_weight)
        for r in jobs.fledge_weight_summary(spark, root).collect()
    }
    assert got["w1"] == (True, 182, 195.0, 210.0)
    assert got["w2"] == (False, None, None, 194.0)
    assert got["w3"] == (True, 182, 150.0, 200.0)
    assert got["w4"] == (True, None, None, 205.0)
    assert "w5" not in got and None not in got and "w7" not in got and "w9" not in got
    dates = {r.row_seq: r.date for r in jobs.clean_weights(spark, root).collect()}
    assert str(dates[7]) == "2023-07-01" and dates[11] is None and dates[12] is None and str(dates[15]) == "1969-12-31"
    for name, sql in [
        ("clean_weights", nest_sql.CLEAN_WEIGHTS_SQL),
        ("fledge_weight_summary", nest_sql.FLEDGE_WEIGHT_SUMMARY_SQL),
        ("weight_date_audit", nest_sql.WEIGHT_DATE_AUDIT_SQL),
    ]:
        assert diff(getattr(jobs, name)(spark, root), root, sql) is None, name


def raw(sheet, line, cells, year=2023, species="RAZO", plot="RAZO colony", nest="1", chamber="A", nest_type="Control"):
    return (sheet, line, year, species, plot, nest, chamber, nest_type, None, *cells)


def test_sheet_ingest(spark, tables):
    sheet = [
        (1, 1, None, None, None, None, None, None, None, "170", "174", "180"),
        raw(1, 2, ["E", "D", "FE"]),
        raw(1, 3, ["A*E", "", "N"], plot="RAZO Jumble", nest_type=None),
        raw(1, 4, ["E", "E", "E"], plot="colony", nest="2", nest_type="Not Used"),
        raw(1, 5, ["E", "E", "D"], plot="colony", nest="3", species="ATPU"),
        raw(1, 6, [None, "", None], plot="colony", nest="4"),
        # A sheet whose second label is unreadable but has a cell below it: rejected whole.
        (2, 1, None, None, None, None, None, None, None, "170", "?", " 180 "),
        raw(2, 2, ["E", "D", "FE"], nest="9"),
        # A repeated day and an unreadable label over empty cells: only that column is dropped.
        (3, 1, None, None, None, None, None, None, None, "170", "170", "12-Jun"),
        raw(3, 2, ["E", " D", None], nest="5", chamber=""),
    ]
    root = tables(nest_sheet=sheet, chick_weights=[weighing(1, "1", "7/1/23", 180.0, plot="RAZO colony"), weighing(2, "1", "7/1/23", 1.0, plot=None)])
    obs = sorted((r.nest_unique, r.doy, r.stage) for r in jobs.nest_observations(spark, root).collect())
    assert obs == [
        ("1_A_JUMBLE", 170, "A*E"),
        ("1_A_JUMBLE", 180, "N"),
        ("1_A_MAIN", 170, "E"),
        ("1_A_MAIN", 174, "D"),
        ("1_A_MAIN", 180, "FE"),
        ("5_NA_MAIN", 170, " D"),
        ("5_NA_MAIN", 170, "E"),
    ]
    status = {(r.sheet_id, r.visit): r.status for r in jobs.sheet_day_labels(spark, root).collect()}
    assert status[(2, 2)] == "rejected" and status[(2, 3)] == "ok"
    assert status[(3, 1)] == status[(3, 2)] == "repeated" and status[(3, 3)] == "unreadable"
    for name in ["nest_observations", "sheet_day_labels", "stage_code_inventory", "nests_listed_twice", "plot_alias_audit"]:
        sql = getattr(nest_sql, name.upper() + "_SQL")
        assert diff(getattr(jobs, name)(spark, root), root, sql) is None, name


NEST_SQL_JOBS = [
    "nest_milestones",
    "hatch_estimate",
    "fledge_intervals",
    "chick_age_bounds",
    "feather_durations",
    "feather_wide",
    "nest_summary",
    "failure_flags",
    "nest_success",
    "classify_with_thresholds",
    "evidence_signals",
    "nest_success_counts",
    "nests_without_chicks",
    "stage_group_daily_counts",
    "nest_label_collisions",
    "weights_without_nest",
    "chick_growth_by_age",
]


def test_nest_jobs_match_reference_sql_on_odd_sheets(spark, tables):
    outcome = {n: v[0] for n, v in OUTCOMES.items()}
    sheet = sheet_rows(outcome) + [
        # The same nest written again under another type, a null chamber and a chamber written 'NA'.
        *sheet_rows({"n1": OUTCOMES["n1"][0]}, sheet_id=2, nest_type="Experiment"),
        *sheet_rows({"x_1": "170:E 175:D 190:F 195:N"}, sheet_id=3, chamber=None),
        *sheet_rows({"x_1": "170:E 176:D"}, sheet_id=4, chamber="NA", plot="colony"),
        *sheet_rows({"n1": "170:E 176:D"}, sheet_id=5, year=None),
        # Cells without a label above them: this sheet is rejected whole.
        sheet_rows({"n2": "170:E"}, sheet_id=6)[0],
        *sheet_rows({"n2": "170:E 171:D 172:D"}, sheet_id=6)[1:],
    ]
    weights = WEIGHTS + [
        weighing(20, "n1", "7/10/23", 199.0),
        weighing(21, "x_1", "7/10/23", 201.0, plot="colony"),
        weighing(22, "x_1", "7/12/23", 180.0, plot="MAIN"),
        weighing(23, "n1", "7/10/23", 199.0, year=None),
    ]
    root = tables(nest_sheet=sheet, chick_weights=weights)
    for name in NEST_SQL_JOBS:
        sql = getattr(nest_sql, name.upper() + "_SQL")
        assert diff(getattr(jobs, name)(spark, root), root, sql) is None, name
    listed = {(r.nest_id, r.year): (r.n_lines, r.nest_types, r.identical) for r in jobs.nests_listed_twice(spark, root).collect()}
    assert listed[("n1", 2023)] == (2, ["Control", "Experiment"], False)
    summary = jobs.nest_summary(spark, root).where("nest_id = 'n1' AND year = 2023").collect()
    assert len(summary) == 2 and len({(r.c_min_age, r.max_weight) for r in summary}) == 1
