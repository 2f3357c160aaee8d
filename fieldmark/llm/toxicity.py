"""Toxicity classifier: a convolutional text network over hashed word embeddings, in numpy.

A word's vector is the sum of two rows of a hashed table, one for the word and
one for its first letters, by which inflected forms share what is learned.
Filters of several widths slide over the whole text; each keeps its maximum.
A threshold per language, found on documents held back from training, shifts
the score so that 0.5 is the cut in every language. The language is guessed
from a text's own letters.

Every labelled document is learned from. Each task trains a copy of the network
on its own documents, and the copies' changes are averaged after every pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmark.llm.storage import stored

BUCKETS = 1 << 18
PREFIX = 5
DIM = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Letters that tell a language from plain English text.
LETTERS = {"de": "äöüß", "fr": "èêçàùœ", "es": "ñóíáú¿"}
MARKS = [[c.encode() for c in letters] for letters in LETTERS.values()]


def guessed_language(text: bytes) -> int:
    """0 for text without tell-tale letters, else 1 + the place of the language whose letters are most frequent."""
    counts = [sum(map(text.count, marks)) for marks in MARKS]
    most = max(counts)
    return 1 + counts.index(most) if most * 200 > len(text) else 0


class _WordIds(dict):
    """Buckets of a word and of its first letters, as one number; forgets all once it holds a million words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        core = word.strip(b".,;:!?\"'()") or word
        start = core.decode(errors="replace")[:PREFIX].encode()
        self[word] = both = crc32(core) % BUCKETS << 32 | crc32(b"^" + start) % BUCKETS
        return both


_ids = _WordIds()


def word_ids(text: bytes | None) -> np.ndarray:
    """(words, 2) buckets of a whole text; a text without words counts as one empty word."""
    both = np.array([*map(_ids.__getitem__, (text or b"").lower().split() or [b""])])
    return np.stack([both >> 32, both & 0xFFFFFFFF], axis=1)


@dataclass
class TextNetwork:
    table: np.ndarray  # (BUCKETS, DIM)
    kernels: list[np.ndarray]  # by width: (width, DIM, FILTERS)
    out: np.ndarray  # (len(WIDTHS) * FILTERS,)
    bias: float
    thresholds: np.ndarray  # logit by guessed language

    def parameters(self) -> np.ndarray:
        """All learned numbers in rows of DIM: those of the table, then the others, filled up with zeros."""
        rest = np.concatenate([*(k.ravel() for k in self.kernels), self.out, [self.bias]])
        return np.vstack([self.table, np.pad(rest, (0, -len(rest) % DIM)).reshape(-1, DIM)])

    def change(self, rows: np.ndarray, by: np.ndarray) -> None:
        """Add ``by`` to these rows of :meth:`parameters`."""
        all_rows = self.parameters()
        all_rows[rows] += by
        self.table, rest = all_rows[:BUCKETS].astype(np.float32), all_rows[BUCKETS:].ravel()
        for i, kernel in enumerate(self.kernels):
            self.kernels[i], rest = rest[: kernel.size].reshape(kernel.shape).astype(np.float32), rest[kernel.size :]
        self.out, self.bias = rest[: len(self.out)], float(rest[len(self.out)])

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The maximum of every filter over the text and where it is; shorter texts are padded with zeros."""
        n = len(ids)
        vectors = np.zeros((n + max(WIDTHS) - 1, DIM), np.float32)
        np.add(self.table.take(ids[:, 0], axis=0), self.table.take(ids[:, 1], axis=0), out=vectors[:n])
        parts = np.concatenate([part for kernel in self.kernels for part in kernel], axis=1).T @ vectors.T
        best, at, start = [], [], 0
        for width in WIDTHS:
            z = parts[start : start + FILTERS, :n]
            for i in range(1, width):
                z = z + parts[start + i * FILTERS : start + (i + 1) * FILTERS, i : n + i]
            top = z.argmax(axis=1)
            at.append(top)
            best.append(z[np.arange(FILTERS), top])
            start += width * FILTERS
        return np.concatenate(best), np.concatenate(at)

    def logit(self, ids: np.ndarray) -> float:
        return float(np.tanh(self.pooled(ids)[0]) @ self.out + self.bias)

    def score(self, text: bytes | None) -> float:
        """From 0 to 1; 0.5 is the threshold of the text's language."""
        shift = self.logit(word_ids(text)) - self.thresholds[guessed_language(text or b"")]
        return float(1 / (1 + np.exp(-np.clip(shift, -30, 30))))


def _first_network(seen: np.ndarray) -> TextNetwork:
    """Random weights, but for one dimension: how much oftener a bucket occurs in toxic than in clean texts.

    ``seen`` has the clean and the toxic documents of each bucket, and in its last column those in all.
    """
    rng = np.random.default_rng(7)
    (clean, toxic), seen = 1 + seen[:, -1], 1 + seen[:, :-1]
    table = rng.normal(0, 0.05, (BUCKETS, DIM)).astype(np.float32)
    table[:, 0] = 0.4 * np.log(seen[1] / seen[0] * clean / toxic) * (seen.sum(axis=0) > 5)
    kernels = [rng.normal(0, 0.2, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in kernels:
        kernel[:, 0, 0] = 1
    out = rng.normal(0, 0.2, len(WIDTHS) * FILTERS)
    return TextNetwork(table, kernels, out, 0.0, np.zeros(1 + len(LETTERS)))


def _documents_per_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(bucket, clean, toxic) of one task's documents; the bucket after the last counts every document."""
    seen = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            seen[label][np.unique(word_ids(text))] += 1
            seen[label][BUCKETS] += 1
    held = np.flatnonzero(seen.any(axis=0))
    yield pd.DataFrame({"bucket": held, "clean": seen[0][held], "toxic": seen[1][held]})


def _train(net: TextNetwork, texts: list[np.ndarray], y: np.ndarray, step: float, rng: np.random.Generator) -> None:
    """Gradient steps text by text; through the maxima only the words under each filter's best place learn."""
    for n in rng.permutation(len(texts)):
        ids = texts[n]
        best, at = net.pooled(ids)
        hidden = np.tanh(best)
        error = 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.bias, -30, 30))) - y[n]
        back = (error * net.out * (1 - hidden**2)).astype(np.float32)
        net.out -= step * error * hidden
        net.bias -= step * error
        for k, kernel in enumerate(net.kernels):
            for f in range(FILTERS):
                place, slope = at[k * FILTERS + f], back[k * FILTERS + f]
                for i, pair in enumerate(ids[place : place + len(kernel)]):
                    vector = net.table[pair].sum(axis=0)
                    net.table[pair] -= step * slope * kernel[i, :, f]
                    kernel[i, :, f] -= step * slope * vector


def _train_pass(docs: DataFrame, net: TextNetwork, step: float) -> None:
    """Train on every document once; a number's change is the mean of the tasks that changed it, by their documents."""
    shared, parts = docs.sparkSession.sparkContext.broadcast(net), [f"p{i}" for i in range(DIM)]

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, n, rng = deepcopy(shared.value), 0, np.random.default_rng(11)
        for batch in batches:
            _train(own, [word_ids(t) for t in batch["text"]], batch["label"].to_numpy(float), step, rng)
            n += len(batch)
        by = own.parameters() - shared.value.parameters()
        rows = np.flatnonzero(by.any(axis=1))
        yield pd.DataFrame(n * by[rows], columns=parts).assign(row=rows, n=n)

    schema = ", ".join([*(f"{p} double" for p in parts), "row int", "n long"])
    mean = [(F.sum(p) / F.sum("n")).alias(p) for p in parts]
    found = docs.mapInPandas(changes, schema).groupBy("row").agg(*mean).toPandas()
    net.change(found["row"].to_numpy(int), found[parts].to_numpy(float))


def _threshold(logits: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the widest stretch of cuts whose errors weigh least; 0 if a class is missing."""
    if len(np.unique(y)) < 2:
        return 0.0
    order = np.argsort(logits)
    logits, y, weight = logits[order], y[order], weight[order]
    errors = np.r_[0, np.cumsum(weight * y)] + np.r_[np.cumsum((weight * (1 - y))[::-1])[::-1], 0]
    cuts = np.r_[logits[0] - 2, (logits[1:] + logits[:-1]) / 2, logits[-1] + 2]
    gaps = np.r_[0, np.diff(logits), 0]
    errors[1:-1][np.diff(logits) == 0] = np.inf  # no cut parts equal logits
    return float(cuts[np.lexsort((-gaps, errors.round(9)))[0]])


def fit_toxicity(docs: DataFrame, labels: DataFrame, epochs: int = 3, rate: float = 0.05) -> TextNetwork:
    """Fit on all documents that ``labels.toxic`` marks 0 or 1; a fifth of them sets the thresholds.

    What reaches the Spark driver does not grow with the documents: counts per
    bucket, mean changes of the network, and counts of rounded scores.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label")).where("label in (0, 1)")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(known.hint("merge"), F.col("doc_id") == F.col("id"))
    texts = stored(texts.select("text", "label", (F.xxhash64("id") % 5 == 0).alias("held")))
    learned, held = texts.where("not held").select("text", "label"), texts.where("held")

    counts = learned.mapInPandas(_documents_per_bucket, "bucket int, clean long, toxic long")
    counts = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    seen = np.zeros((2, BUCKETS + 1))
    seen[:, counts["bucket"].to_numpy(int)] = counts[["clean", "toxic"]].to_numpy(float).T
    net = _first_network(seen)
    for epoch in range(epochs):
        _train_pass(learned, net, rate / (1 + epoch))

    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("struct<language: int, logit: double>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"language": [guessed_language(t or b"") for t in texts], "logit": [round(shared.value.logit(word_ids(t)), 3) for t in texts]})

    rows = held.select(judged("text").alias("x"), "label").groupBy("x.language", "x.logit", "label").count().toPandas()
    rows = rows.sort_values(["logit", "label", "language"])
    language, logits, y, n = (rows[c].to_numpy(float) for c in ("language", "logit", "label", "count"))
    common = _threshold(logits, y, n)
    for k in range(len(net.thresholds)):
        own = language == k
        enough = min((n * y)[own].sum(), (n * (1 - y))[own].sum()) >= 20
        net.thresholds[k] = _threshold(logits[own], y[own], n[own]) if enough else common
    return net


def toxicity_score(docs: DataFrame, net: TextNetwork, text: str = "text") -> Column:
    """Score from 0 to 1 of a text column; higher means more toxic. Null and empty texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        net = shared.value
        return pd.Series([net.score(t) for t in texts], dtype=float)

    return score(F.col(text).cast("binary"))
