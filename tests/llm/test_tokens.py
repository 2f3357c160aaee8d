"""Token operators against the tokenizer libraries themselves, on small texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldmark.llm import jobs
from fieldmark.llm.bpe import WordBpe, round_trip

PARTS = [
    "hello", "Thereor", "don't", "WE'LL", "É", "é", "日本語", "😀", "👩‍👩‍👧", "½", "42", "x1y2", "...", "?!", "ΣΑΣ", "İ", "ß", "ﬁ", " ", " ", "\x85", "\x1c", "\x0b", "\t",
    "\n", "\r\n", " ", "  ", "   ", "<|endoftext|>", "<|startoftext|>x", "<|ENDOFTEXT|>", "</w>", "_", "'s", "'", "؀", "한국어", "नमस्ते", "​", "﻿", "a" * 30, "<0x0A>", "<s>",
]


def odd_texts(n, more=()):
    rng = random.Random(6)
    parts = [*PARTS, *more]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 25))) for _ in range(n)]
    return [*texts, None, "", " ", "  ", "\n", "one", "one ", " one", "ab" * 3000, "日" * 700, "".join(rng.choices("etaoinshr", k=5000))]


def written(spark, tmp_path, texts, name="documents"):
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)] + [(0, texts[0], "y", "y"), (None, "no id", "x", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, chunk string, rank string").repartition(3)
    frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    return [r[:2] for r in rows]


def by_id(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0))


def test_ids_and_decoded_texts_equal_the_library(spark, tmp_path):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    tokenizer.no_truncation()
    rows = written(spark, tmp_path, odd_texts(400))
    want = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want.append((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))))
    assert by_id(jobs.token_round_trip(spark, str(tmp_path)).collect()) == by_id(want)
    assert round_trip(spark.createDataFrame([], "doc_id long, text string"), jobs.tokenizer_path()).count() == 0


def test_long_words_join_as_short_ones(monkeypatch):
    with open(jobs.tokenizer_path(), encoding="utf-8") as file:
        codec = WordBpe(file.read())
    rng = random.Random(2)
    for _ in range(300):
        word = [*rng.choices("etaoinshrd", k=rng.randint(1, 60))]
        word[-1] += "</w>"
        assert codec._join_long([*word]) == codec.join([*word])


def plain_alignment(text, a, b):
    """Tokens with their byte ranges by decoding one after another; links by comparing all tokens with all."""
    if not text:
        return None
    letters = {v: k for k, v in a_letters().items()}
    whole = (" " + text).encode()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_parts = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
        return None
    ranges = []
    for parts in (a_parts, b_parts):
        at, own = 0, []
        for p in parts:
            own.append((at, at := at + len(p)))
        ranges.append(own)
    links = [(x, y) for x, (s, e) in zip(a_ids, ranges[0]) for y, (t, f) in zip(b_ids, ranges[1]) if s < f and t < e]
    cuts = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
    groups, start = [], 0
    for cut in cuts:
        inside = [",".join(str(i) for i, (s, e) in zip(ids, own) if start <= s and e <= cut) for ids, own in zip((a_ids, b_ids), ranges)]
        groups.append("|".join(inside))
        start = cut
    return len(a_ids), len(b_ids), groups, links


def a_letters():
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {i: chr(i) for i in shown}
    for i in range(256):
        if i not in table:
            table[i] = chr(256 + len(table) - len(shown))
    return table


def test_only_ids_are_kept_of_a_stretch():
    from fieldmark.llm.alignment import Aligner

    with open(jobs.tokenizer_path(jobs.BYTE_TOKENIZER), encoding="utf-8") as a, open(jobs.tokenizer_path(jobs.PIECE_TOKENIZER), "rb") as b:
        aligner = Aligner(a.read(), b.read())
    n_a, n_b, *_ = aligner.align("unheard-of wörds 😀\nin one text")
    assert sum(map(len, aligner.kept.values())) == 4 * (n_a + n_b) > 0


@pytest.mark.parametrize("chunk", [4_000_000, 100])
def test_alignment_equals_brute_force(spark, tmp_path, chunk):
    a = Tokenizer.from_file(jobs.tokenizer_path(jobs.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=jobs.tokenizer_path(jobs.PIECE_TOKENIZER))
    texts = [t for t in odd_texts(150, ["▁"]) if t is None or len(t) < 1000]
    rows = written(spark, tmp_path, texts)
    found = [plain_alignment(text, a, b) for _, text in rows]
    count = Counter(pair for f in found if f for pair in set(f[3]))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    want = []
    for (doc_id, _), f in zip(rows, found):
        if f is None:
            want.append((doc_id, 0, 0, 0, 0, "", 0, 0))
            continue
        n_a, n_b, groups, links = f
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        want.append((doc_id, n_a, n_b, len(groups), len(links), digest, sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links)))
    assert sum(f is not None for f in found) > 100
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    names = "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"
    if chunk > 1000:
        assert by_id(jobs.token_alignment(spark, str(tmp_path)).select(*names).collect()) == by_id(want)
        return
    # Documents in many chunks give the same counts.
    from fieldmark.llm.alignment import align_documents, weigh_links

    paths = jobs.tokenizer_path(jobs.BYTE_TOKENIZER), jobs.tokenizer_path(jobs.PIECE_TOKENIZER)
    aligned = align_documents(docs, *paths).withColumn("chunk", F.xxhash64("doc_id") % 20)
    result = weigh_links(aligned).select("doc_id", "n_best", "count_sum").collect()
    assert by_id(result) == by_id((w[0], w[6], w[7]) for w in want)
    assert weigh_links(align_documents(docs.limit(0), *paths)).count() == 0
