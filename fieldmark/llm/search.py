"""Exact top-k search by inner product, by selection on score histograms.

All scores of a block of queries are counted in histograms. The bin that holds
the k-th best score is cut into finer bins, until it is one score wide. Then all
rows with that score or more are taken, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmark.session import new_run_dir

BINS = 1024
QUERY_BLOCK = 2048
ROW_BLOCK = 2048

Queries = dict[int, tuple[np.ndarray, np.ndarray]]


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> Queries:
    """By dimension: ids and matrix of floor(scale * x); vectors with null or non-finite parts are left out."""
    found = {}
    lengths = np.array(vectors.value_lengths().fill_null(-1))
    for dim in np.unique(lengths[lengths > 0]):
        mask = pa.array(lengths == dim)
        x = vectors.filter(mask).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)
        own = ids.filter(mask)
        good = np.isfinite(x).all(axis=1) & own.is_valid().to_numpy(zero_copy_only=False)
        found[int(dim)] = own.fill_null(0).to_numpy()[good], np.floor(scale * x[good])
    return found


def _scores(batches: Iterator[pa.RecordBatch], queries: Queries, scale: int):
    """(dimension, row ids, scores) by blocks of rows; a query's own row scores the least number."""
    for batch in batches:
        for dim, (ids, rows) in whole_vectors(batch.column(0), batch.column(1), scale).items():
            if dim in queries:
                query_ids, asked = queries[dim]
                for at in range(0, len(ids), ROW_BLOCK):
                    part = rows[at : at + ROW_BLOCK]
                    exact = dim * np.abs(asked).max(initial=0) * np.abs(part).max(initial=0) < 2**53
                    scores = (asked @ part.T).astype(np.int64) if exact else asked.astype(np.int64) @ part.T.astype(np.int64)
                    scores[query_ids[:, None] == ids[at : at + ROW_BLOCK]] = np.iinfo(np.int64).min
                    yield dim, ids[at : at + ROW_BLOCK], scores


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})


def _histograms(queries: Queries, low: dict[int, np.ndarray], width: int, k: int, scale: int) -> Callable:
    """Counts by query and bin, from the best bin down to the one that holds a block's k-th best score."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, _, scores in _scores(batches, queries, scale):
            valid = scores >= low[dim][:, None]
            bins = np.minimum((scores - np.where(valid, low[dim][:, None], scores)) // width, BINS - 1)
            query = np.broadcast_to(np.arange(len(scores))[:, None], scores.shape)
            counts = np.bincount((query * BINS + bins)[valid], minlength=len(scores) * BINS).reshape(-1, BINS)
            better = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            query, bins = np.nonzero((counts > 0) & (better < k))
            yield _table(query=queries[dim][0][query], bin=bins, n=counts[query, bins])

    return count


def _best(queries: Queries, low: dict[int, np.ndarray], k: int, scale: int) -> Callable:
    """Rows that reach their query's k-th best score; of a block's ties, no more than k are needed."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, ids, scores in _scores(batches, queries, scale):
            query, row = np.nonzero(scores >= low[dim][:, None])
            order = np.lexsort((ids[row], -scores[query, row], query))
            query, row = query[order], row[order]
            first = np.searchsorted(query, query)
            near = np.arange(len(query)) - first < k
            query, row = query[near], row[near]
            yield _table(query_id=queries[dim][0][query], vec_id=ids[row], score=scores[query, row])

    return take


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the highest scores for each query.

    Both tables hold (vec_id, embedding). A score is the inner product of the
    whole numbers floor(scale * x). A query's own id is no answer to it. Ties go
    to the smaller vec_id; a query with fewer candidates gets all. Ids or vectors
    that are null, empty, or hold null or non-finite parts take no part, and only
    vectors of equal length meet. Of queries that share an id, the least vector
    asks. Scores must fit 64 bits.

    Queries pass in blocks of some 2048, so that what is sent to the tasks and
    what comes back (at most ``k`` bins per query and block of rows, summed by
    Spark) stays bounded however many vectors and queries there are.
    """
    spark = vectors.sparkSession
    out = new_run_dir(spark, "llm")
    vectors = vectors.select("vec_id", "embedding")
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).where("vec_id is not null")
    blocks = 1 + queries.count() // QUERY_BLOCK
    longest = vectors.mapInArrow(_longest(scale), "dim long, square double").groupBy("dim").agg(F.max("square").alias("square"))
    longest = {row["dim"]: row["square"] for row in longest.toLocalIterator()}
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        asked = whole_vectors(*(rows.column(c).combine_chunks() for c in ("vec_id", "embedding")), scale) if rows.num_rows else {}
        low, reach = {}, 1
        for dim, (_, matrix) in asked.items():
            bound = int(np.sqrt((matrix**2).sum(axis=1).max(initial=0) * longest.get(dim, 0))) + 1
            low[dim], reach = np.full(len(matrix), -bound), max(reach, 2 * bound + 1)
        while reach > 1:
            width = -(-reach // BINS)
            found = vectors.mapInArrow(_histograms(asked, low, width, k, scale), "query long, bin long, n long")
            found = found.groupBy("query", "bin").agg(F.sum("n").alias("n"))
            better = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
            kth = found.withColumn("better", better).where(F.col("better") - F.col("n") < k).groupBy("query")
            kth = kth.agg(F.min("bin").alias("bin"), F.max("better").alias("n")).where(F.col("n") >= k)
            bins = {row["query"]: row["bin"] for row in kth.collect()}
            for dim, (ids, _) in asked.items():
                low[dim] = low[dim] + width * np.array([bins.get(i, 0) for i in ids.tolist()], np.int64)
            reach = width if width > 1 else 1
        vectors.mapInArrow(_best(asked, low, k, scale), schema).write.mode("append").parquet(out)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = spark.read.schema(schema).parquet(out).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _longest(scale: int) -> Callable:
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, (_, rows) in whole_vectors(batch.column(0), batch.column(1), scale).items():
                yield pa.RecordBatch.from_pydict({"dim": [dim], "square": [float((rows**2).sum(axis=1).max(initial=0))]})

    return squares
