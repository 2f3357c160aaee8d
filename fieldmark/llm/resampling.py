"""Importance resampling of documents towards a target collection.

Runs of one to three words are hashed into buckets. A bucket's gain is the
logarithm of how much more common it is in the target texts, and a document's
weight the sum of its gains. With Gumbel noise added, the highest scores are a
draw without replacement in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmark.llm.storage import stored

#: Lower-cases A-Z and turns all ASCII but letters and digits into spaces.
WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK = 65_536
PLACE = (1 << 33) - 1


def word_runs(text: str | None, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three words of a text, in blocks; the first array also has one entry per word."""
    words = (text or "").encode().translate(WORDS).split()
    for at in range(0, len(words), BLOCK):
        part = words[at : at + BLOCK + 2]
        spaced = [b" " + w for w in part]
        found = [*map(crc32, part)]
        for n in range(3):
            yield np.array(found[:BLOCK], np.int64) % buckets
            found = [*map(crc32, spaced[n + 1 :], found)]


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of words all texts (text) have in each bucket; each task sends one row per bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for runs in word_runs(text, buckets):
                    total += np.bincount(runs, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target to that in the source, all counts raised by one."""
    more, less = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * more / ((s + 1) * less))) for s, t in zip(source.tolist(), target.tolist())])


def _noise(doc_id: int, seed: int) -> int:
    """Thousandths of a standard Gumbel number that depends on the id alone."""
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row of ``docs``; the score is null without an id."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gains = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                runs = [(len(r), int(gains[r].sum())) for r in word_runs(text, len(gains))]
                n, weight = (sum(x) for x in zip(*runs)) if runs else (0, 0)
                known = not pd.isna(doc_id)
                rows.append((doc_id if known else None, sum(r[0] for r in runs[::3]), n, weight, weight + _noise(doc_id, seed) if known else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_features", "weight", "score"]).astype("Int64")

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, n_words long, n_features long, weight long, score long")


def with_ranks(scored: DataFrame, run_rows: int = 20_000, most_runs: int = 1000) -> DataFrame:
    """``scored`` with ``rank``: 1 for the highest score, ties to the smaller doc_id.

    Parallel sorting by regular sampling: rows are sorted in up to ``most_runs``
    runs. Rows at regular distances in the runs, at most the square of their
    number, give the splitters. Rows between two splitters meet in a task, which
    merges them, and counts of earlier segments turn places into ranks. Places in
    the runs break the last ties, so that a segment has twice its share of rows at
    most, however many rows are alike.
    """
    number = min(most_runs, 1 + scored.count() // run_rows)
    order = [F.desc("score"), F.asc("doc_id")]
    runs = stored(scored.repartition(number).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    step = max(1, runs.count() // number**2)
    key = [(-F.col("score")).alias("score"), "doc_id", "place"]
    sample = runs.where(F.col("place").bitwiseAND(F.lit(PLACE)) % step == step // 2).select(*key)
    sample = sorted(tuple(row) for row in sample.toLocalIterator())
    splitters = scored.sparkSession.sparkContext.broadcast([sample[len(sample) * i // number] for i in range(1, number)] if sample else [])

    @F.pandas_udf("int")
    def segment(score: pd.Series, doc_id: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series([*map(bisect_right, repeat(splitters.value), zip(score, doc_id, place))], dtype="int32")

    rows = stored(runs.withColumn("segment", segment(*key)))
    sizes = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("segment", (F.sum("n").over(Window.orderBy("segment")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*order, "place"))
    ranked = rows.withColumn("within", within).join(F.broadcast(before), "segment")
    return ranked.select(*scored.columns, (F.col("before") + F.col("within")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42, run_rows: int = 20_000) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text); ``rank`` is null for rows not drawn.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred
    are drawn, rounded down. ``target`` holds the texts (text) to come near to.
    Null and empty texts have no features and weight 0. Rows without doc_id have
    no score and are never drawn. Repeated rows are drawn each for itself, next to
    each other. Empty tables count as having no features.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = stored(score_documents(docs, gains, seed))
    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ranked = with_ranks(scored.where(fit), run_rows)
    drawn = scored.where(fit).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
    rest = scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("n_words")
