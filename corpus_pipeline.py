"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage
before it kept, and ``folder`` the snapshot with the ``labels`` table. Its result
is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmark.llm.jobs import SCHEDULES, tokenizer_path
from fieldmark.llm.lines import drop_repeated_lines
from fieldmark.llm.mixing import mix_sources, training_order, word_count
from fieldmark.llm.packing import pack_documents
from fieldmark.llm.quality import fit_quality, quality_score
from fieldmark.llm.simhash import near_duplicates
from fieldmark.llm.storage import read_table, stored

#: The share of its words that must be a document's own. Near copies with one word in thirty changed keep less.
OWN_WORDS = 0.6


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, scores 0.5 or more."""
    forest = fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(forest) >= 0.5)


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stood in earlier ones; those with less than :data:`OWN_WORDS` left are dropped.

    What is left of such a document are the scraps around the edits of a near
    copy, which no longer resemble the original.
    """
    kept = drop_repeated_lines(docs, min_words=50)
    gone = F.aggregate("removed", F.lit(0), lambda n, run: n + run["end"] - run["start"] + 1)
    left = word_count(F.col("text"))
    return kept.where(F.col("removed").isNull() | (left > OWN_WORDS * (left + gone))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates one document, that with the least id; documents without an id stay.

    Texts are grouped by their hashes and not by doc_id, so an id with several
    texts does not tie their groups together.
    """
    copy = F.xxhash64("text").alias("copy")
    known = docs.where("doc_id is not null")
    groups = near_duplicates(known.select(copy.alias("doc_id"), "text"), shingle_words=3)
    groups = groups.select(F.col("doc_id").alias("copy"), "component_id").distinct()
    leasts = known.select("doc_id", copy).groupBy("copy").agg(F.min("doc_id").alias("doc_id"))
    kept = leasts.join(groups, "copy").groupBy("component_id").agg(F.min(F.struct("doc_id", "copy")).alias("kept"))
    rows = known.select(F.struct("doc_id", copy).alias("key"), F.struct(*docs.columns).alias("row"))
    found = rows.join(stored(kept.select("kept")).hint("merge"), F.col("key") == F.col("kept")).dropDuplicates(["key"])
    return found.select("row.*").union(docs.where("doc_id is null"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, left out or repeated as their source's target asks."""
    return training_order(mix_sources(docs, SCHEDULES, budget=1.5, most=2.0))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 4096."""
    return pack_documents(docs, tokenizer_path(), capacity=4096, end_id=1)


STAGES = [
    ("quality", good_documents),
    ("repeated lines", fresh_lines),
    ("near-duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a snapshot folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
