"""Importance resampling against a plain version, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from fieldmark.llm import resampling

DOCS = "doc_id long, text string, score string, rank string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_weights_scores_and_ranks_equal_a_plain_version(spark, monkeypatch):
    rng = random.Random(3)
    pool = ["Oak", "elm", "ash-tree", "É2", "日本", "x_y", "fir,", "42", "\x00", "ﬁn", "pine\n", "İ"]
    texts = [" ".join(rng.choices(pool[: rng.randint(2, 12)], k=rng.randint(0, 60))) for _ in range(700)]
    rows = [*enumerate(texts), (800, None), (801, ""), (802, "fir " * 5000), *[(5, texts[5])] * 90, (None, texts[6])]
    target = [" ".join(rng.choices(pool[:4], k=30)) for _ in range(40)] + [None, ""]
    bucket = lambda f: crc32(f.encode()) % 10000
    source_counts = Counter(bucket(f) for _, t in rows for f in features(t)[1])
    target_counts = Counter(bucket(f) for t in target for f in features(t)[1])
    size, target_size = sum(source_counts.values()), sum(target_counts.values())
    gain = lambda b: math.floor(1000 * math.log((target_counts[b] + 1) * (size + 10000) / ((source_counts[b] + 1) * (target_size + 10000))))
    want, fit = [], []
    for doc_id, text in rows:
        n_words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        if doc_id is None:
            want.append((None, len(found), weight, None))
            continue
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        want.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
        if n_words >= 20:
            fit.append((-want[-1][3], doc_id))
    docs = spark.createDataFrame([(*r, "x", "x") for r in rows], DOCS).repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    monkeypatch.setattr(resampling, "BLOCK", 50)
    result = resampling.resample(docs, goal, run_rows=60).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r)[:4] for r in result), key=key) == sorted(want, key=key)
    drawn = sorted((r.rank, r.doc_id) for r in result if r["rank"] is not None)
    assert drawn == [(n + 1, doc_id) for n, (_, doc_id) in enumerate(sorted(fit)[: len(fit) * 5 // 100])] and len(drawn) > 15
    assert resampling.resample(docs.limit(0), goal.limit(0)).count() == 0


def test_ranks_hold_for_many_equal_scores(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i % 997), int(s)) for i, s in enumerate(rng.integers(0, 3, 5000))] + [(1, 1)] * 3000
    frame = spark.createDataFrame(rows, "doc_id long, score long").repartition(6)
    found = resampling.with_ranks(frame, run_rows=500)
    want = [(-s, i) for s, i in sorted((-s, i) for i, s in rows)]
    assert [(r.score, r.doc_id) for r in found.orderBy("rank").collect()] == want
    assert found.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()[:] == (1, 8000, 8000)
