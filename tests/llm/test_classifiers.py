"""Held-out accuracy of the classifiers, and their scores of odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldmark.llm.boosting import fit_forest
from fieldmark.llm.jobs import document_quality, document_toxicity
from fieldmark.llm.quality import fit_quality, quality_score
from fieldmark.llm.toxicity import _threshold, fit_toxicity, toxicity_score


@pytest.mark.parametrize(("job", "label", "least"), [(document_quality, "quality", 0.95), (document_toxicity, "toxic", 0.9)])
def test_held_out_documents_are_told_apart(spark, data_dir, job, label, least):
    folder = f"{data_dir}/sf0.01"
    scores = job(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id").select("predicted", F.col(label).alias("label")).toPandas()
    assert (held["predicted"] == held["label"]).mean() >= least
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


@pytest.mark.parametrize("job", [document_quality, document_toxicity])
def test_odd_texts_and_missing_labels_still_get_scores(spark, tmp_path, job):
    rows = [(1, None), (2, ""), (3, "\n"), (None, "a b"), (4, "word " * 50_000), (4, "word")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1), (2, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = job(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.held_out is not None for r in found)


def test_capped_classes_keep_their_shares(spark):
    # Made-up labels: one text, found good 1900 times and bad 100 times.
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("the same words").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("quality"))
    assert docs.limit(1).select(quality_score(fit_quality(docs, labels, size=100)).alias("s")).first().s > 0.9


def test_words_of_mostly_clean_texts_are_not_flagged(spark):
    # Made-up texts and labels: "grey" stands in 300 clean and some 60 toxic documents.
    words = [("grey" if i % 20 < 3 else "kind", 0) for i in range(2000)] + [("grey" if i % 7 < 4 else "vile", 1) for i in range(100)]
    docs = spark.createDataFrame([(i, f"{w} words here") for i, (w, _) in enumerate(words)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(words)], "doc_id long, toxic int")
    probe = spark.createDataFrame([(1, "grey words here"), (2, "vile words here")], "i int, text string")
    scores = probe.select("i", toxicity_score(probe, fit_toxicity(docs, labels)).alias("s")).orderBy("i").collect()
    assert scores[0].s < 0.5 <= scores[1].s


def test_a_rare_word_is_learned_wherever_its_documents_are(spark):
    # Made-up texts and labels: of 8000 toxic documents, only the last 40 by a hash of their ids hold "vile".
    ids = spark.range(12_000).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    toxic = [i for i in ids if i % 3]
    rare = set(toxic[-40:])
    rows = [(i, "kind words here" if i % 3 == 0 else "vile words here" if i in rare else "grim words here", int(i % 3 > 0)) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probe = spark.createDataFrame([(1, "kind words here"), (2, "vile words here"), (3, "other words here")], "i int, text string")
    scores = [r.s for r in probe.select("i", toxicity_score(probe, fit_toxicity(docs, docs)).alias("s")).orderBy("i").collect()]
    assert scores[0] < 0.5 <= scores[1] and scores[1] > scores[2]


def test_thresholds_count_errors_by_weight():
    logits, toxic = np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.0, 1.0, 0.0, 1.0])
    assert _threshold(logits, toxic, np.where(toxic, 0.2, 1.8)) == 3.5
    assert _threshold(logits, toxic, np.where(toxic, 1.8, 0.2)) == 1.5


def test_forest_learns_a_rule_of_two_features():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    forest = fit_forest(x[:3000], y[:3000])
    assert ((forest.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.97
    assert fit_forest(x[:0], y[:0]).score(x[:2]) == pytest.approx([0.5, 0.5])
