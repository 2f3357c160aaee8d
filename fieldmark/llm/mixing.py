"""Mixing of sources to target weights along a training run.

Each source has a weight schedule over the run. Its integral sets the source's
share of the words to train on, and its course sets when they come. A document
copy that starts after ``o`` words of its source gets the position at which the
source's schedule has asked for ``o`` words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmark.llm.storage import stored

#: Parts of a source's shuffled order that are counted as wholes.
PARTS = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _shuffled(docs_id: Column, text: Column) -> Column:
    """A document's fixed place in its source's shuffled order, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(docs_id, text), 11) / F.lit(float(1 << 53))


def _part(place: Column) -> Column:
    return F.floor(place * PARTS).cast("int")


def source_plan(docs: DataFrame, schedules: list[list[float]], budget: float, most: float) -> DataFrame:
    """One row per source: size, target and the words before each part of its shuffled order.

    ``schedules`` are dealt to the sources in order of name, null last, again and
    again. Each lists weights for equal phases of the run, and their mean is the
    source's weight. The targets share ``budget`` times all words by weight; no
    target exceeds ``most`` times its source's words, and what one source cannot
    take is shared by weight among the others.
    """
    parts = docs.select("source", _part(_shuffled(F.col("doc_id"), F.col("text"))).alias("part"), word_count(F.col("text")).alias("words"))
    parts = parts.groupBy("source", "part").agg(F.sum("words").alias("words"))
    filled = F.map_from_entries(F.collect_list(F.struct("part", "words")))
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size"), filled.alias("filled"))
    sizes = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.coalesce(F.element_at("filled", p), F.lit(0).cast("long")))
    running = F.aggregate(
        sizes, F.array(F.lit(0).cast("long")), lambda done, n: F.array_append(done, F.element_at(done, -1) + n)
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.array(*(F.array(*map(F.lit, map(float, s))) for s in schedules))
    sources = sources.select(
        "source", "source_size", running.alias("starts"), F.get(dealt, (F.row_number().over(by_name) - 1) % len(schedules)).alias("phases")
    )
    weight = F.aggregate("phases", F.lit(0.0), lambda a, w: a + w) / F.size("phases")
    sources = sources.withColumns({"weight": weight, "cap": most * F.col("source_size")})
    # In the order of cap / weight, let all sources before one take their caps and share the rest
    # of the budget by weight: the share per weight is highest where the caps end to matter.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rest = budget * F.sum("source_size").over(Window.partitionBy()) - capped
    level = F.max(F.col("share")).over(Window.partitionBy())
    sources = sources.withColumn("share", rest / weights).withColumn("level", level)
    target = F.least(F.col("cap"), F.col("level") * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"), "starts", "phases")


def _position(demand: Column, phases: Column) -> Column:
    """The moment, from 0 to 1, by which a schedule has asked for the share ``demand`` of its words."""
    total = F.aggregate(phases, F.lit(0.0), lambda a, w: a + w)
    start = F.struct((demand * total).alias("left"), F.lit(0.0).alias("at"), F.lit(False).alias("over"))

    def step(state: Column, weight: Column) -> Column:
        ends = state["over"] | (state["left"] <= weight)
        moved = F.when(state["over"] | (weight <= 0), 0.0).when(ends, state["left"] / weight).otherwise(1.0)
        moved = F.when(~state["over"] & (weight <= 0) & (state["left"] > 0), 1.0).otherwise(moved)
        left = F.when(ends, state["left"]).otherwise(state["left"] - weight)
        return F.struct(left.alias("left"), (state["at"] + moved).alias("at"), ends.alias("over"))

    return F.aggregate(phases, start, step, lambda state: state["at"] / F.size(phases))


def mix_sources(docs: DataFrame, schedules: list[list[float]], budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """(row, plan, positions) for every row of ``docs`` (doc_id, text, source, ...).

    ``row`` holds all columns of the document, ``plan`` its source's size and
    target, and ``positions`` the places of its copies in the run, from 0 to 1:
    none if the mix leaves it out, several if the source is repeated. Whole
    documents are taken, in a fixed shuffled order, until the source's target is
    nearest, give or take one 1024th of the source. Null texts count no words; a
    null source is a source of its own. An empty table gives an empty mix.

    Only counts per source and part are shuffled. The plan has one short row per
    source and is stored, so that Spark broadcasts it if its real size allows.
    """
    plan = stored(source_plan(docs, schedules, budget, most)).select(F.struct("*").alias("plan"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = rows.join(plan, F.col("row.source").eqNullSafe(F.col("plan.source")))
    place = _shuffled(F.col("row.doc_id"), F.col("row.text"))
    part = _part(place)
    start, end = F.get("plan.starts", part), F.get("plan.starts", part + 1)
    offset = start + (place * PARTS - part) * (end - start)
    size, target = F.col("plan.source_size"), F.col("plan.target")
    passes = F.ceil((target - (start + end) / 2) / size).cast("int")
    passes = F.when(size > 0, F.greatest(F.lit(0), F.least(passes, F.ceil(F.lit(most)).cast("int")))).otherwise(0)
    at = lambda k: _position(F.least(F.lit(1.0), ((k - 1) * size + offset) / target), F.col("plan.phases"))
    positions = F.when(passes > 0, F.transform(F.sequence(F.lit(1), passes), at)).otherwise(F.array().cast("array<double>"))
    return joined.select("row", "plan", positions.alias("positions"))


def training_order(mix: DataFrame) -> DataFrame:
    """The mixed documents' own columns, a row per copy, range-sorted by position."""
    copies = mix.select("row", F.explode("positions").alias("position"))
    return copies.orderBy("position", "row.doc_id").select("row.*")
