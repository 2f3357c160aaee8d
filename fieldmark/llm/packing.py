"""Packing of tokenized documents into sequences of a fixed length.

The lengths of all pieces are whole numbers up to the sequence length, so a
table of counts by length describes the whole packing problem. It is solved on
that table, for many equal sequences at a time, and the actual pieces are then
dealt to the places made for their lengths.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldmark.llm.storage import stored

#: Groups of equal cardinality to which large lengths are rounded up.
GROUPS = 200
PIECE = "piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids, as little-endian 32-bit numbers, of words that hold no ASCII white space.

    For tokenizers that lower-case letter by letter (so all but the final sigma
    can be lower-cased first) and part letters and digits from stops. Those that
    hand a word of the letters a to z to their model as it is need nothing but the
    model for it.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        normal = tokenizer.normalizer.normalize_str(ascii_lowercase) if tokenizer.normalizer else ascii_lowercase
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(normal) if tokenizer.pre_tokenizer else [(normal, None)]
        self.plain = [part for part, _ in parts] == [ascii_lowercase]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= 1_000_000:
            self.clear()
        if word[-1] in ".," and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and word != word.lower() and "Σ" not in word:
            ids = self[word.lower()]
        elif self.plain and word.isascii() and word.isalpha():
            ids = np.array([token.id for token in self.model.tokenize(word)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, for tokenizers that never join what white space parts."""
        return b"".join([self[word] for word in (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if word])


@lru_cache(maxsize=1)
def _words_of(tokenizer: str) -> WordTokens:
    """One table of words for all tasks of a worker process."""
    return WordTokens(Tokenizer.from_str(tokenizer))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each text's ids and ``end_id``, cut every ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer file; the file is read once and sent to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        words = _words_of(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id long, {PIECE}")


@dataclass
class Run:
    """``count`` sequences filled alike. Items are (length, first rank, pieces per sequence)."""

    count: int
    free: int
    items: list[tuple[int, int, int]] = field(default_factory=list)

    def split(self, count: int) -> Run:
        """Keep ``count`` sequences and return the others."""
        rest = Run(self.count - count, self.free, [(n, rank + count * k, k) for n, rank, k in self.items])
        self.count = count
        return rest

    def add(self, length: int, rank: int, each: int) -> None:
        self.items.append((length, rank, each))
        self.free -= length * each


def _fullest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[int]:
    """The groups of the fullest sequence that holds the largest group left."""
    first = int(np.flatnonzero(left)[0])
    room = capacity - sizes[first]
    came_by = np.full(room + 1, -1)
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    for g in np.flatnonzero(left):
        size, layer = sizes[g], reached.copy()
        for _ in range(min(int(left[g]) - (g == first), room // size)):
            moved = np.zeros_like(reached)
            moved[size:] = layer[:-size]
            layer = moved & ~reached
            if not layer.any():
                break
            came_by[layer] = g
            reached |= layer
        if reached[room]:
            break
    chosen, at = [first], int(np.flatnonzero(reached)[-1])
    while at:
        chosen.append(int(came_by[at]))
        at -= sizes[chosen[-1]]
    return chosen


def _large_runs(counts: np.ndarray, small: int, capacity: int) -> list[Run]:
    """Pack lengths above ``small``: round up by groups, find configurations, then put in the true lengths."""
    lengths = np.arange(len(counts) - 1, small, -1)
    lengths = lengths[counts[lengths] > 0]
    bounds = np.r_[0, counts[lengths].cumsum()]  # ranks from the longest piece on
    total = int(bounds[-1])
    if not total:
        return []
    starts = np.unique(np.linspace(0, total, min(GROUPS, total) + 1).astype(int))
    ends, taken = starts[1:], starts[:-1].copy()
    sizes = lengths[np.searchsorted(bounds, taken, "right") - 1]
    runs = []
    while (left := ends - taken).any():
        groups, each = np.unique(_fullest(sizes, left, capacity), return_counts=True)
        times = int((left[groups] // each).min())
        slots = []
        for g in np.repeat(groups, each):
            slots.append(int(taken[g]))
            taken[g] += times
        inside = [bounds[(bounds > s) & (bounds < s + times)] - s for s in slots]
        cuts = np.unique(np.concatenate([[0, times], *inside])).astype(int)
        for a, b in zip(cuts, cuts[1:]):
            run = Run(int(b - a), capacity)
            for s in slots:
                k = int(np.searchsorted(bounds, s + a, "right")) - 1
                run.add(int(lengths[k]), int(s + a - bounds[k]), 1)
            runs.append(run)
    return runs


def plan_sequences(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Places for ``counts[n]`` pieces of each length n up to ``capacity``.

    A row (length, rank, each, sequence_id, offset) says that from the piece
    ``rank`` of that length on, every ``each`` pieces go one after another into
    the next sequence, from ``offset`` on. Large lengths are packed by linear
    grouping; small ones then go where they leave the least room.
    """
    small = capacity // 8
    runs = _large_runs(counts, small, capacity)
    by_room: list[list[Run]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        by_room[run.free].append(run)
    for length in range(min(small, len(counts) - 1), 0, -1):
        rank, left, room = 0, int(counts[length]), length
        while left:
            while room <= capacity and not by_room[room]:
                room += 1
            if room > capacity:
                run = Run(-(-left // (capacity // length)), capacity)
                runs.append(run)
            else:
                run = by_room[room].pop()
            each = min(run.free // length, left)
            if run.count * each > left:
                rest = run.split(left // each)
                runs.append(rest)
                by_room[rest.free].append(rest)
            run.add(length, rank, each)
            by_room[run.free].append(run)
            rank += run.count * each
            left -= run.count * each
            room = length if room > capacity else room
    rows, first = [], 0
    for run in runs:
        offset = 0
        for length, rank, each in run.items:
            rows.append((length, rank, each, first, offset))
            offset += length * each
        first += run.count if run.items else 0
    plan = pd.DataFrame(rows, columns=["length", "rank", "each", "sequence_id", "offset"], dtype="int64")
    return plan.sort_values(["length", "rank"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, share_rows: int = 100_000) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of ``docs`` (doc_id, text).

    Texts are tokenized whole and end with ``end_id``; only those longer than
    ``capacity`` are cut. Null texts count as empty and have one piece of one id.
    Repeated rows are packed each for itself. Every sequence is filled from 0
    without gaps. An empty table gives no rows.

    The Spark driver sees one count per length, and sends back a plan whose size
    depends on the number of lengths alone. Pieces get their rank among those of
    their length in shares of some ``share_rows`` rows, however common a length is.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id))
    shares = 1 + pieces.count() // share_rows
    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares))
    pieces = pieces.withColumn("share", share)
    sizes = stored(pieces.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["length"]] = row["n"]
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity).to_numpy().T)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = pieces.withColumn("within", within).join(sizes.select("length", "share", before.alias("before")), ["length", "share"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, each, sequence, offset = plan.value
        order = lambda n, r: n * (1 << 48) + r
        at = np.searchsorted(order(lengths, ranks), order(length.to_numpy(), rank.to_numpy()), "right") - 1
        turn, within = np.divmod(rank.to_numpy() - ranks[at], each[at])
        return pd.DataFrame({"sequence_id": sequence[at] + turn, "offset": offset[at] + within * length.to_numpy()})

    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("within")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
