"""Properties of the nest milestones over generated observations."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldmark.plans.nests import milestones as ms
from fieldmark.plans.nests.sheets import NEST_KEY

CODES = ["E", "A*E", "D", "FE", "F", "Ep", "X", "N", "U", "PFC", "MFC", "ATPU", "fe", " D"]
OBS_SCHEMA = "year int, species string, plot string, nest_id string, chamber string, nest_type string, nest_unique string, doy int, stage string"
NO_WEIGHTS = (
    "year int, species string, nest_id string, plot string, ever_fledged_weight boolean, "
    "fledge_weight_day int, fledge_weight_value double, max_weight double"
)

observation = st.tuples(
    st.sampled_from([2022, 2023, None]),
    st.sampled_from(["1", "2", None]),
    st.sampled_from(["A", None]),
    st.sampled_from(["Control", "Experiment", None]),
    st.integers(min_value=160, max_value=230),
    st.sampled_from(CODES),
)
FAST = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, obs):
    rows = [(y, "RAZO", "MAIN", n, c, t, f"{n}_{c}_MAIN", d, s) for y, n, c, t, d, s in obs]
    return spark.createDataFrame(rows, OBS_SCHEMA)


def rows_of(df):
    cols = sorted(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def join_on_nest(left, right, how="inner"):
    """Join two per-nest tables on the nest key with nulls equal, keeping the left key."""
    r = right.withColumnsRenamed({c: f"r_{c}" for c in NEST_KEY})
    cond = None
    for c in NEST_KEY:
        term = F.col(c).eqNullSafe(F.col(f"r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"r_{c}" for c in NEST_KEY])


@FAST
@given(st.lists(observation, min_size=1, max_size=40))
def test_partitioning_does_not_change_milestones(spark, obs):
    df = frame(spark, obs)
    base = ms.nest_milestones(df)
    shuffled = ms.nest_milestones(df.repartition(7, "doy").orderBy(F.rand(3)))
    assert rows_of(base) == rows_of(shuffled)
    assert all(r.n_after_chick is None or r.u_after_chick is None for r in base.collect())


@FAST
@given(st.lists(observation, min_size=1, max_size=40))
def test_fused_summary_equals_join_of_parts(spark, obs):
    df = frame(spark, obs)
    fused = ms.nest_summary(df, spark.createDataFrame([], NO_WEIGHTS)).drop("nest_unique", *ms.FLEDGE_COLUMNS)
    parts = ms.nest_milestones(df)
    for part in (ms.hatch_estimate(df), ms.fledge_intervals(df), ms.chick_age_bounds(df)):
        parts = join_on_nest(parts, part)
    parts = join_on_nest(parts, ms.feather_wide(df), "left")
    parts = join_on_nest(parts, df.select(*NEST_KEY, "nest_type").distinct())
    assert rows_of(fused) == rows_of(parts)


@FAST
@given(st.lists(observation, min_size=1, max_size=30), st.lists(observation, min_size=1, max_size=30))
def test_adding_a_season_leaves_other_seasons_alone(spark, obs, extra):
    base = frame(spark, obs)
    added = frame(spark, obs + [(2030, *o[1:]) for o in extra])
    before = ms.nest_milestones(base)
    after = ms.nest_milestones(added).where(F.col("year").isNull() | (F.col("year") != 2030))
    assert rows_of(before) == rows_of(after)
