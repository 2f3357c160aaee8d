"""Corpus jobs over a snapshot folder: functions of (spark, folder) that return DataFrames.

Documents are ``documents`` (doc_id, text, lang, source, n_chars) and their
``labels`` (doc_id, quality, toxic); ``pages`` has web pages and ``embeddings``
vectors.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmark.llm import mixing, multiset_hash
from fieldmark.llm.alignment import align_documents, weigh_links
from fieldmark.llm.bpe import round_trip
from fieldmark.llm.lines import drop_repeated_lines
from fieldmark.llm.packing import pack_documents
from fieldmark.llm.quality import fit_quality, quality_score
from fieldmark.llm.resampling import resample
from fieldmark.llm.search import exact_top_k
from fieldmark.llm.secrets import BASE_RULES, find_secrets
from fieldmark.llm.simhash import near_duplicates
from fieldmark.llm.storage import read_table, stored
from fieldmark.llm.toxicity import fit_toxicity, toxicity_score
from fieldmark.llm.urls import Rule, judge_urls, page_links

#: Weights of the sources over three phases of a training run: the first kind fades, the third grows.
SCHEDULES = [[4.0, 3.0, 2.0], [1.0, 1.0, 1.0], [1.0, 2.0, 3.0]]
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]
WORD_TOKENIZER, BYTE_TOKENIZER, PIECE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """A document's fold among ``parts``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def _predicted(scores: DataFrame) -> DataFrame:
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: (doc_id, fingerprint, component_id), fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted); labels of held-out documents are not learned from."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(3) == 1
    forest = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return _predicted(docs.select("doc_id", held_out.alias("held_out"), quality_score(forest).alias("score")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted); labels of held-out documents are not learned from."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(5) == 0
    network = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return _predicted(docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, network).alias("score")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, positions), in training order; left-out documents come first."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), SCHEDULES, budget=1.5, most=2.0)
    size = mixing.word_count(F.col("row.text"))
    rows = mix.select("row.doc_id", size.alias("size"), "plan.source_size", "plan.target", "positions")
    rows = rows.withColumn("taken", F.col("size") * F.size("positions"))
    return rows.select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(F.get("positions", F.lit(0)), "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path(), capacity=4096, end_id=1)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, page_links(pages), URL_RULES)


def _next_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id): the next smaller id, and for the smallest id the largest one.

    Ids are sorted by ranges, so no task sees more than its own range.
    """
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    ids = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    ends = ids.groupBy("part").agg(F.max("doc_id").alias("largest"))
    by_part = Window.orderBy("part")
    last = F.max("largest").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("part", F.coalesce(F.lag("largest").over(by_part), last).alias("before"))
    smaller = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ids.withColumn("smaller", smaller).join(ends, "part").select("doc_id", F.coalesce("smaller", "before").alias("next_id"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints follow an edit: each document against a copy whose last third is another's start.

    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next). The
    other document is the one with the next smaller id, and for the last the first.
    Null texts count as empty. Repeated rows stay, each with its own result; of
    rows that share an id, one gives its start to others. A row without an id is
    edited with nothing. An empty table gives no rows.
    """
    docs = read_table(spark, folder, "documents")
    n = F.char_length(F.coalesce("text", F.lit("")))
    thirds = docs.groupBy("doc_id").agg(F.max(F.floor(n / 3)).cast("int").alias("third"))
    links = stored(_next_ids(docs).join(thirds, "doc_id").select(F.struct("next_id").alias("giver"), F.struct("doc_id").alias("asker"), "third"))
    # Both joins take the texts by the same key, so that Spark shuffles them once.
    texts = docs.select(F.struct("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    heads = texts.join(links.hint("merge"), F.col("key") == F.col("giver")).select(
        "asker", F.struct(F.left("text", "third").alias("head"), multiset_hash.fingerprint(F.col("text")).alias("next")).alias("giver")
    )
    heads = heads.groupBy("asker").agg(F.min("giver").alias("giver")).select("asker", "giver.*")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - third), F.left(F.coalesce("head", F.lit("")), third))
    rows = texts.join(heads.hint("merge"), F.col("key") == F.col("asker"), "left").select(
        "key.doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        multiset_hash.fingerprint(F.col("text")).alias("own"),
        multiset_hash.fingerprint(edited).alias("edited"),
        F.coalesce("next", multiset_hash.fingerprint(F.lit(""))).alias("next"),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        multiset_hash.as_text(F.col("own")).alias("fingerprint"),
        multiset_hash.as_text(F.col("edited")).alias("edited_fingerprint"),
        multiset_hash.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        multiset_hash.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): secrets found in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with passages of 50 words or more removed where they repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, folder, "documents"), min_words=50)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their tokens are.

    (doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum).
    """
    docs = read_table(spark, folder, "documents")
    aligned = align_documents(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every document's token ids and the text they decode to."""
    texts = round_trip(read_table(spark, folder, "documents"), tokenizer_path())
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): documents drawn for their likeness to the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
