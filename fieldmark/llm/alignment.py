"""Alignment of the tokens of two tokenizers by the bytes that they stand for.

Neither tokenizer joins what a space after a word parts, so texts are cut there
and each stretch is tokenized once and then looked up. The tokens' decoded bytes
add up to the text, so their lengths say where each token ends.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldmark.llm.bpe import byte_letters
from fieldmark.llm.storage import stored

CUT = re.compile(r"(?<=\S)(?= +\S)")
#: In texts without it, every space is such a cut.
WIDE = re.compile(r"\A\s|\s\s|\s\Z")
#: Stretches that a worker process keeps.
KEPT = 600_000
#: Characters of text in a chunk of documents.
CHUNK = 4_000_000
ALIGNED = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class Aligner:
    """Aligns a byte-level tokenizer (a) with a piece tokenizer with byte fallback (b), both of which see a space before the text."""

    def __init__(self, a: str, b: bytes):
        self.a, self.b = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True  # their strings are plain text
        of_letter = {letter: bytes([i]) for i, letter in enumerate(byte_letters())}
        tokens = self.a.get_vocab()
        self.a_bytes = np.full(max(tokens.values()) + 1, b"", object)
        for token, i in tokens.items():
            self.a_bytes[i] = b"".join(of_letter.get(c, c.encode()) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = np.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], object)
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        numbers = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = np.array([[f"{i}{mark}" for i in numbers] for mark in ",|;"], object)
        self.kept: dict[str, bytes] = {}  # ids of a, then those of b inverted

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a and of b for a space and ``text``; stretches are kept without their first space, which b adds itself."""
        if len(self.kept) > KEPT:
            self.kept = {}
        kept, stretches = self.kept, [s[1:] for s in CUT.split(" " + text)] if WIDE.search(text) else text.split(" ")
        if new := [*set(stretches).difference(kept)]:
            for stretch, b_ids in zip(new, self.b.encode(new, num_threads=1)):
                kept[stretch] = array("i", self.a.encode(" " + stretch, add_special_tokens=False).ids + [~i for i in b_ids]).tobytes()
        ids = np.frombuffer(b"".join([kept[s] for s in stretches]), "i4")
        of_b = ids < 0
        return ids[~of_b], ~ids[of_b]

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """Ids of a and b group by group; ``a_last`` and ``b_last`` mark the last of each group."""
        group = np.r_[2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1]
        written = np.r_[self.written[a_last.astype("i1"), a], self.written[2 * b_last.astype("i1"), b]]
        return "".join(written[np.argsort(group, kind="stable")].tolist())[:-1]

    def align(self, text: str | None) -> tuple:
        """(n_a, n_b, n_groups, n_links, groups, pairs, times) of a whole text."""
        a, b = self._tokens(text) if text else (np.zeros(0, "i4"),) * 2
        if not text or not b"".join(self.a_bytes[a].tolist()) == b"".join(self.b_bytes[b].tolist()) == f" {text}".encode():
            return 0, 0, 0, 0, "", np.zeros(0, "i8"), np.zeros(0, "i4")
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        in_b, in_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
        a_last, b_last = b_ends[in_b] == a_ends, a_ends[in_a] == b_ends
        # Two tokens overlap in one stretch of bytes, which ends where the first of them does.
        links = np.r_[a.astype("i8") << 32 | b[in_b], (a[in_a].astype("i8") << 32 | b)[~b_last]]
        pairs, times = np.unique(links, return_counts=True)
        return len(a), len(b), int(a_last.sum()), len(links), self._groups(a, b, a_last, b_last), pairs, times.astype("i4")


@lru_cache(maxsize=1)
def _aligner_of(a: str, b: bytes) -> Aligner:
    return Aligner(a, b)


def align_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Tokens of every row of ``docs`` (doc_id, text) by two tokenizers, aligned by bytes.

    ``a`` is the path of a byte-level tokenizer file and ``b`` that of a piece
    model. ``groups`` lists the smallest stretches that both end together, as
    ids of a, ``|``, ids of b. ``pairs`` holds the pairs of ids (a << 32 | b) whose
    bytes overlap, ``times`` how often each does. Null and empty texts, and those
    whose bytes a tokenizer changes, have no tokens. Repeated rows stay. Documents
    of one ``chunk`` were read together and have bounded texts in all.
    """
    with open(a, encoding="utf-8") as first, open(b, "rb") as second:
        files = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, rows, size, chunk = _aligner_of(*files.value), [], 0, 0
        frame = lambda: pd.DataFrame(rows, columns=[c.split()[0] for c in ALIGNED.split(", ")]).astype({"doc_id": "Int64"})
        for batch in batches:
            for doc_id, text, part in zip(batch["doc_id"], batch["text"], batch["part"]):
                rows.append((part << 32 | chunk, doc_id, *aligner.align(text)))
                size += len(text or "")
                if size > CHUNK:
                    yield frame()
                    rows, size, chunk = [], 0, chunk + 1
            yield frame()
            rows = []

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInPandas(align, ALIGNED)


def _weigh(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over a chunk's links of their pairs' counts."""
    order = np.argsort(known := counts["pair"].to_numpy())
    pairs, times = docs["pairs"].combine_chunks(), docs["times"].combine_chunks().flatten().to_numpy()
    of = order[np.searchsorted(known, pairs.flatten().to_numpy(), sorter=order)] if len(times) else order[:0]
    ends = np.cumsum(pairs.value_lengths().to_numpy())
    docs = docs.drop_columns(["pairs", "times"])
    for name, weight in (("n_best", counts["best"]), ("count_sum", counts["n"])):
        total = np.r_[0, np.cumsum(weight.to_numpy()[of] * times)]
        docs = docs.append_column(name, pa.array(np.diff(total[np.r_[0, ends]]), pa.int64()))
    return docs


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of pairs and times.

    A pair counts the documents that hold it. ``count_sum`` adds up the counts of
    a document's links, and ``n_best`` numbers the links whose count is the highest
    of their id of a, ties included.

    Pairs are counted within each chunk first, so a pair that all documents hold
    is one row per chunk. The counts then return to the chunks by the same rows, and
    each task sees only the pairs of its own documents.
    """
    aligned = stored(aligned)
    parts = stored(aligned.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count(F.lit(1)).alias("n")))
    totals = parts.groupBy("pair").agg(F.sum("n").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.call_function("shiftright", "pair", F.lit(32))))
    totals = stored(totals.withColumn("best", (F.col("n") == highest).cast("long")))
    counts = parts.select("chunk", "pair").join(totals, "pair")
    kinds = {**dict(aligned.drop("pairs", "times").dtypes), "n_best": "long", "count_sum": "long"}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return aligned.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(_weigh, schema).drop("chunk")
