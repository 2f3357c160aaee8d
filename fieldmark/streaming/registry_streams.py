"""Logger status kept current from a deployment stream, and the de-duplicated
core bird table kept current from batches of all three registry logs.

Every row of a log states facts of its band: a value (an identity spelling, a
lab sex, a logger id) or flags. A fact is one narrow row of the stored table,
and of the stream's state, so a band with very many spellings (all handlings
without a ring are one band) is many rows and never one growing row. Flags only
turn from false to true and values are kept once, so repeated rows change
nothing, and equal facts are combined in each task before they move. The
per-band answers are joined from the facts when the table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldmark.functions.text import blank_to_null, is_blank
from fieldmark.plans.registry.core import BAND, CORE_COLUMNS
from fieldmark.streaming.changelog import latest_by_key, read_changes, write_changes

FACT_KEY = [BAND, "kind", "v1", "v2", "v3"]
FLAGS = ["blood", "feather", "fta", "tagged", "open"]
FACT_SCHEMA = T.StructType([*(T.StructField(c, T.StringType()) for c in FACT_KEY), *(T.StructField(c, T.BooleanType()) for c in FLAGS)])


def _fact(kind: str, *values: Column, **flags: Column) -> Column:
    none = F.lit(None)
    return F.struct(
        F.lit(kind).alias("kind"),
        *(v.cast("string").alias(f"v{i}") for i, v in enumerate([*values, none, none, none][:3], 1)),
        *(flags.get(name, none).cast("boolean").alias(name) for name in FLAGS),
    )


def banding_facts(banding: DataFrame) -> DataFrame:
    """Identity spellings and sample flags of handling rows (null/blank band is one group)."""
    flags = _fact(
        "flags",
        blood=F.col("blood_sample_taken") == "Y",
        feather=F.col("feather_sample_taken") == "Y",
        fta=F.col("tests_performed_desc") == "FTA",
    )
    identity = _fact("id", *(blank_to_null(c) for c in ("species", "prefix", "suffix")))
    return banding.select(blank_to_null(BAND).alias(BAND), F.inline(F.array(identity, flags)))


def sex_facts(sex_results: DataFrame) -> DataFrame:
    """Lab sexes of results with a band (a null band matches nothing)."""
    return sex_results.where(~is_blank(BAND)).select(BAND, F.inline(F.array(_fact("sex", blank_to_null("sex")))))


def tagging_facts(tagging: DataFrame) -> DataFrame:
    """Logger ids of deployments, and whether one is still out (null/blank band is one group)."""
    flags = _fact("flags", tagged=F.lit(True), open=is_blank("time_local_retrieve"))
    return tagging.select(blank_to_null("band").alias(BAND), F.inline(F.array(_fact("tag", blank_to_null("tag_id")), flags)))


def fact_state(facts: DataFrame) -> DataFrame:
    """Each distinct fact once, its flags combined by OR; in a stream, the facts a micro-batch touched."""
    return facts.groupBy(*FACT_KEY).agg(*(F.bool_or(name).alias(name) for name in FLAGS))


def _start(facts: DataFrame, checkpoint: str, output: str, available_now: bool) -> StreamingQuery:
    writer = (
        fact_state(facts)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_changes(df, output, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _flags_per_band(facts: DataFrame) -> DataFrame:
    """One row per band: its flags (false if never set) and its number of distinct loggers."""
    flags = (F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in FLAGS)
    return facts.groupBy(BAND).agg(*flags, F.count_if((F.col("kind") == "tag") & F.col("v1").isNotNull()).alias("n_tags"))


def start_logger_status(tagging_stream: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Start the logger status stream; the facts each micro-batch touched go to ``output``."""
    return _start(tagging_facts(tagging_stream), checkpoint, output, available_now)


def read_logger_status(spark: SparkSession, output: str) -> DataFrame:
    """Current status per band: band_number, tagged, n_tags, tag_retrieval_needed."""
    facts = latest_by_key(read_changes(spark, output, FACT_SCHEMA), FACT_KEY)
    return _flags_per_band(facts).select(BAND, "tagged", "n_tags", F.col("open").alias("tag_retrieval_needed"))


def start_core_table(
    banding_stream: DataFrame,
    sex_stream: DataFrame,
    tagging_stream: DataFrame,
    checkpoint: str,
    store: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the de-duplicated core bird table under ``store`` current as the three logs arrive.

    Each micro-batch costs in proportion to its own rows. Its facts replace
    their earlier versions in the stored table, and a replayed batch writes
    identical rows under the same batch id.
    """
    tagged = tagging_facts(tagging_stream).where(F.col(BAND).isNotNull())
    facts = banding_facts(banding_stream).unionByName(sex_facts(sex_stream)).unionByName(tagged)
    return _start(facts, checkpoint, f"{store}/core", available_now)


def read_core_table(spark: SparkSession, store: str) -> DataFrame:
    """The current core table: one row per band, identity spelling and lab sex (null if there is none).

    Bands never handled have no identity and give no rows; untagged bands get null logger columns.
    """
    facts = latest_by_key(read_changes(spark, f"{store}/core", FACT_SCHEMA), FACT_KEY)
    ids = facts.where("kind = 'id'").select(F.col("v1").alias("species"), BAND, F.col("v2").alias("prefix"), F.col("v3").alias("suffix"))
    sexes = facts.where("kind = 'sex'").select(BAND, F.col("v1").alias("sex"))
    tagged = F.col("tagged")
    birds = _flags_per_band(facts).select(
        F.col(BAND).alias("__band"),
        F.col("blood").alias("blood_collected"),
        F.col("feather").alias("feather_collected"),
        F.col("fta").alias("fta_test"),
        F.when(tagged, tagged).alias("tagged"),
        F.when(tagged, F.col("n_tags")).alias("n_tags"),
        F.when(tagged, F.col("open")).alias("tag_retrieval_needed"),
    )
    return ids.join(birds, F.col(BAND).eqNullSafe(F.col("__band"))).join(sexes, BAND, "left").select(*CORE_COLUMNS)
