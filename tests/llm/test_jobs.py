"""Corpus jobs and the pipeline on a small snapshot made up for the tests."""

import hashlib
import math
import random

import pytest

import corpus_pipeline
from fieldmark.llm import jobs
from tests.llm.test_corpus_operators import plain_simhash, plain_spans, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose of three sources with exact copies, near copies, quoted passages, junk and invented credentials."""
    folder, rng = tmp_path_factory.mktemp("corpus"), random.Random(1)
    docs, labels = {}, {}
    for i in range(240):
        docs[i] = ". ".join(prose(1000 * i + j, 12).capitalize() for j in range(rng.randint(15, 30))) + "."
        labels[i] = 1
    for i in range(240, 400):  # one or two words over and over
        docs[i], labels[i] = " | ".join([prose(i, 1), prose(-i, 1)] * 60), 0
    kinds = {"plain": range(0, 60), "exact": range(400, 420), "near": range(420, 450), "quoting": range(450, 470)}
    for i in kinds["exact"]:
        docs[i] = docs[i - 400]
    for i in kinds["near"]:
        docs[i] = " ".join("edited" if rng.random() < 0.025 else word for word in docs[i - 400].split())
    for i in kinds["quoting"]:
        docs[i] = ". ".join(prose(7000 * i + j, 12) for j in range(12)) + ". " + " ".join(docs[55].split()[:55])
    docs |= {500: None, 501: "", 502: 'token="a1b2c3d4e5" AKIA' + "Q7" * 8 + " " + "deadbeef" * 5}
    rows = [(i, t, "en", "abc"[i % 3], len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, q in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), docs, kinds


def test_jobs_return_what_their_columns_promise(spark, corpus):
    folder, docs, _ = corpus
    found = {r.doc_id: r for r in jobs.document_components(spark, folder).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{plain_simhash(t):016x}" for i, t in docs.items()}
    assert found[405].component_id == found[5].component_id == 5
    for r in jobs.document_secrets(spark, folder).collect():
        spans = plain_spans(docs[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[3] == k for s in spans) for k in ("assign", "access", "hex"))
    mix = jobs.source_mix(spark, folder).collect()
    for source in range(3):
        rows = [r for r in mix if r.doc_id % 3 == source]
        assert {r.source_size for r in rows} == {sum(r.size for r in rows)}
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows) + rows[0].source_size / 500
        assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)


def test_search_asks_every_fiftieth_vector(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(160)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = dict(spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect())
    whole = {i: [math.floor(256 * x) for x in v] for i, v in stored.items()}
    want = set()
    for q in (0, 50, 100, 150):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, str(tmp_path)).collect()} == want


def test_pages_are_judged_by_the_given_rules(spark, tmp_path):
    urls = ["https://a.org/x", "http://www.example.org/es/1", "http://example.org/en/12", "https://b.com/fr/", "https://b.com/de/1", "https://b.net/", "b.com/de/", None]
    spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = [(r.rule, r.verdict) for r in jobs.page_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()]
    block, allow = "block", "allow"
    assert found == [("org/", allow), ("example.org/es/", block), ("example.org/en/1", block), ("com/fr/", allow), ("com/de/", block), *[(None, allow)] * 3]


def test_pipeline_drops_junk_and_copies_and_keeps_clean_documents(spark, corpus):
    folder, docs, kinds = corpus
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    columns = kept.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(range(240)) <= left.keys() and not left.keys() & set(range(240, 400))
    assert not left.keys() & set(kinds["exact"])
    assert len(left.keys() & set(kinds["near"])) <= 10  # some have edits in nearly every stretch of 50 words
    assert set(kinds["quoting"]) <= left.keys() and all(left[i] == docs[i] for i in range(240))
    packed = corpus_pipeline.run(spark, folder).collect()
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert packed and max(ends.values()) <= 4096 and {r.doc_id for r in packed} <= left.keys()
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
        assert empty.count() == 0
