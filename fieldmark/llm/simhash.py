"""SimHash near-duplicate detection with an index over fingerprint bytes.

Fingerprints that differ in at most three of 64 bits agree in at least five of
their eight bytes. Any five of the positions 0-7 hold four whose numbers XOR
to zero, and there are 14 such fours, so each fingerprint enters 14 posting
lists keyed by four bytes at their positions. Within a list, pairs are tallied
on all eight positional bytes; those that reach five are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmark.llm.components import connected_components
from fieldmark.llm.storage import stored

MAX_BITS = 3
MIN_BYTES = 8 - MAX_BITS
LISTS = [sum(0xFF << 8 * p for p in four) for four in combinations(range(8), 4) if reduce(xor, four) == 0]
SHORT_LIST = 64
BLOCK = 65_536


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over word shingles (ASCII lower-cased, split at ASCII white space, repeats included).

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether fingerprints agree in enough positional bytes and then differ in few enough bits."""
    diff = np.bitwise_xor(a, b)
    tally = (diff.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = tally >= MIN_BYTES
    near[near] = np.bitwise_count(diff[near].view(np.uint64)) <= MAX_BITS
    return near


def _long_list(prints: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of a long list's links; what is reached once is not compared again."""
    ends, roots, left = [], [], np.arange(len(prints))
    while len(left):
        root, front, left = left[0], [left[0]], left[1:]
        while front and len(left):
            near = _near(np.full(len(left), prints[front.pop()]), prints[left])
            ends.append(ids[left[near]])
            roots.append(np.full(near.sum(), ids[root]))
            front.extend(left[near])
            left = left[~near]
    return np.concatenate(ends or [ids[:0]]), np.concatenate(roots or [ids[:0]])


def _list_links(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    sizes = np.diff(np.r_[starts, len(keys)])
    run = np.repeat(np.arange(len(starts)), sizes)
    short = sizes <= SHORT_LIST
    found = [_long_list(prints[s : s + n], ids[s : s + n]) for s, n in zip(starts[~short], sizes[~short])]
    for step in range(1, int(sizes[short].max(initial=1))):
        at = np.flatnonzero((run[step:] == run[:-step]) & short[run[step:]])
        at = at[_near(prints[at], prints[at + step])]
        found.append((ids[at], ids[at + step]))
    a, b = (np.concatenate([f[i] for f in found] or [ids[:0]]) for i in (0, 1))
    return pd.DataFrame({"a": a, "b": b})


def _posting_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of a partition sorted by posting list; a list cut by the end of a batch waits for the next."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (rows["mask"].to_numpy() == rows["mask"].iloc[-1]) & (rows["key"].to_numpy() == rows["key"].iloc[-1])
        cut = len(rows) - int(last.sum())
        if cut:
            yield _links_of(rows[:cut])
        rest = rows[cut:]
    if rest is not None:
        yield _links_of(rest)


def _links_of(rows: pd.DataFrame) -> pd.DataFrame:
    return _list_links(rows[["mask", "key"]].to_numpy(), rows["fingerprint"].to_numpy(), rows["first_id"].to_numpy())


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id long, text string).

    Documents link when their fingerprints differ in at most three bits;
    ``component_id`` is the least doc_id that links reach. Null and blank texts
    have fingerprint 0 and link like others. A row without doc_id takes the
    component of its fingerprint's other rows, or null where it has none.
    Repeated rows stay, with equal results. Other columns are ignored.

    Equal fingerprints are reduced to one row before they enter the index, and
    lists yield spanning links and not all pairs, so that a large group of
    copies costs in proportion to its size.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    prints = stored(docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint")))
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    masks = F.array(*(F.lit(m - (m >> 63 << 64)) for m in LISTS))
    postings = (
        firsts.where("first_id is not null")
        .select("fingerprint", "first_id", F.explode(masks).alias("mask"))
        .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
    )
    components = connected_components(postings.mapInPandas(_posting_links, "a long, b long"))
    groups = firsts.join(components, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(stored(groups), "fingerprint").select("doc_id", "fingerprint", "component_id")
