"""Fledging-weight status and nest milestones kept current from streams of
weighings and of nest-sheet lines.

Both keep only mergeable per-day state in Spark's state store: per weighing
group and day (a crossing flag, the day's first weight in file order, its
peak), and per sheet, visit column and nest (a flag per code set). A late row
for an earlier day simply updates that day's state, so the crossing day moves
back and a nest's last chick day moves on without replaying history. The
per-nest answer is a small aggregate over that state, computed when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldmark.config import FeatherCodes, NestSheetLayout, StageCodes, Thresholds, WeightCohortExclusion
from fieldmark.functions.logic import not_in
from fieldmark.functions.text import blank_to_null, is_blank, recode, whole_number
from fieldmark.operators.joins import unpack_key
from fieldmark.operators.reshape import wide_to_long
from fieldmark.operators.timeline import crossing_days, crossing_summary
from fieldmark.plans.nests.milestones import MILESTONE_COLUMNS, measures_from_days
from fieldmark.plans.nests.sheets import NEST_KEY
from fieldmark.plans.nests.weights import FLEDGE_COLUMNS, WEIGHT_KEY, parsed_weights
from fieldmark.streaming.changelog import latest_by_key, read_changes, write_changes


def _start(df: DataFrame, checkpoint: str, output: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_changes(batch, output, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- weighings

DAY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("species", T.StringType()),
        T.StructField("nest_id", T.StringType()),
        T.StructField("plot", T.StringType()),
        T.StructField("__day", T.IntegerType()),
        T.StructField("__hit", T.BooleanType()),
        T.StructField("__first", T.DoubleType()),
        T.StructField("__max", T.DoubleType()),
    ]
)


def fledge_day_state(
    weights: DataFrame,
    threshold: float = Thresholds().fledge_weight,
    exclusion: WeightCohortExclusion = WeightCohortExclusion(),
) -> DataFrame:
    """Per weighing group and day of year: crossing flag, first weight by row_seq, peak."""
    return crossing_days(parsed_weights(weights, exclusion), WEIGHT_KEY, "doy", "chick_weight", "row_seq", threshold)


def start_fledge_weights(
    weights_stream: DataFrame,
    checkpoint: str,
    output: str,
    threshold: float = Thresholds().fledge_weight,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the weighing stream; changed (group, day) states go to ``output``."""
    return _start(fledge_day_state(weights_stream, threshold), checkpoint, output, available_now)


def read_fledge_weights(spark: SparkSession, output: str) -> DataFrame:
    """Current fledging-weight summary per weighing group."""
    days = latest_by_key(read_changes(spark, output, DAY_STATE_SCHEMA), [*WEIGHT_KEY, "__day"])
    out = crossing_summary(days, WEIGHT_KEY, "ever_fledged_weight", "fledge_weight_day", "fledge_weight_value", "max_weight")
    return out.select(*WEIGHT_KEY, *FLEDGE_COLUMNS)


# ---------------------------------------------------------------- sheet lines

def _code_sets(stages: StageCodes, feathers: FeatherCodes) -> dict[str, tuple[str, ...]]:
    return {**stages.groups(), **{f"f_{k}": v for k, v in feathers.groups().items()}}


def sheet_cell_state(
    lines: DataFrame,
    layout: NestSheetLayout = NestSheetLayout(),
    stages: StageCodes = StageCodes(),
    feathers: FeatherCodes = FeatherCodes(),
) -> DataFrame:
    """Per (sheet, visit column, kind, nest): the label text of label lines, the
    count of filled cells of nest lines (any species), and for usable nest lines
    of the layout's species one flag per code set."""
    sid = layout.sheet_col
    is_label = F.col(layout.line_col) == layout.label_line
    usable = (~is_label) & (F.col("species") == layout.species) & not_in("nest_type", [layout.not_used_type])
    nest = F.struct(
        F.col("year"),
        blank_to_null("species").alias("species"),
        recode(blank_to_null("plot"), layout.plot_aliases).alias("plot"),
        blank_to_null("nest_id").alias("nest_id"),
        blank_to_null("chamber").alias("chamber"),
    )
    keyed = lines.select(
        sid,
        F.when(is_label, F.lit("label")).otherwise(F.lit("cell")).alias("kind"),
        F.when(usable, nest).alias("nest"),
        *layout.visits_in(lines.columns),
    )
    cells = wide_to_long(keyed, [sid, "kind", "nest"], layout.visits_in(lines.columns), value_col="cell", position_col="visit")
    filled = ~is_blank("cell")
    cells = cells.where(filled | (F.col("kind") == "label"))
    flags = [
        F.bool_or(F.col("nest").isNotNull() & F.col("cell").isin(list(codes))).alias(name)
        for name, codes in _code_sets(stages, feathers).items()
    ]
    return cells.groupBy(sid, "visit", "kind", "nest").agg(
        F.max(F.when(F.col("kind") == "label", F.col("cell"))).alias("label"),
        F.count_if((F.col("kind") == "cell") & filled).alias("n_filled"),
        F.bool_or(F.col("nest").isNotNull() & filled).alias("seen"),
        *flags,
    )


def start_nest_milestones(
    lines_stream: DataFrame,
    checkpoint: str,
    output: str,
    layout: NestSheetLayout = NestSheetLayout(),
    available_now: bool = True,
) -> StreamingQuery:
    """Start the sheet-line stream; changed (sheet, visit, nest) states go to ``output``."""
    return _start(sheet_cell_state(lines_stream, layout), checkpoint, output, available_now)


def cell_state_schema(stages: StageCodes, feathers: FeatherCodes) -> T.StructType:
    nest = T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("species", T.StringType()),
            T.StructField("plot", T.StringType()),
            T.StructField("nest_id", T.StringType()),
            T.StructField("chamber", T.StringType()),
        ]
    )
    fields = [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("visit", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("nest", nest),
        T.StructField("label", T.StringType()),
        T.StructField("n_filled", T.LongType()),
        T.StructField("seen", T.BooleanType()),
    ]
    fields += [T.StructField(name, T.BooleanType()) for name in _code_sets(stages, feathers)]
    return T.StructType(fields)


def read_nest_milestones(
    spark: SparkSession,
    output: str,
    stages: StageCodes = StageCodes(),
    feathers: FeatherCodes = FeatherCodes(),
) -> DataFrame:
    """Current milestones per nest: day labels validated per sheet (a sheet with a missing
    or unreadable label over a filled cell contributes nothing), then the milestone
    aggregate over (nest, day) flags."""
    state = latest_by_key(read_changes(spark, output, cell_state_schema(stages, feathers)), ["sheet_id", "visit", "kind", "nest"])
    labels = state.where((F.col("kind") == "label") & F.col("label").isNotNull()).select("sheet_id", "visit", whole_number("label").alias("doy"))
    filled = (
        state.where(F.col("kind") == "cell")
        .groupBy("sheet_id", "visit")
        .agg(F.sum("n_filled").alias("n_filled"))
    )
    checked = filled.join(labels, ["sheet_id", "visit"], "left")
    bad = checked.where(F.col("doy").isNull() & (F.col("n_filled") > 0)).select("sheet_id").distinct()
    valid = labels.where(F.col("doy").isNotNull()).join(bad, "sheet_id", "left_anti")
    names = list(_code_sets(stages, feathers))
    cells = state.where((F.col("kind") == "cell") & F.col("nest").isNotNull() & F.col("seen"))
    days = (
        cells.join(valid, ["sheet_id", "visit"], "inner")
        .groupBy("nest", "doy")
        .agg(*[F.bool_or(n).alias(n) for n in names])
    )
    return unpack_key(measures_from_days(days, feathers).select("nest", *MILESTONE_COLUMNS), NEST_KEY, "nest")
