"""Removal of passages that already stood in an earlier document, to the word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmark.llm.storage import stored

KEY = ("doc_id", "copy")
#: Of the rare pairs on each side of a rare pair, so many are compared with it.
NEIGHBOURS = 5
#: How many rare pairs of words a window's first words hold on average.
RARE = 5


def _hashes(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``hashes``, the hash of every word of ``text``; explode keeps Spark from working them out anew for each use."""
    words = F.array_remove(F.split("text", r"\s+"), "")
    return docs.where("text is not null").select(*columns, F.explode(F.array(F.transform(words, lambda w: F.xxhash64(w)))).alias("hashes"))


def _seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, copy, start, last, gram, context, again): seeds that stand for all windows of ``min_words`` words.

    A window's seed is the pair of words with the least hash among those that start
    in its first two thirds, so equal windows have equal seeds, and ``gram``, a hash
    of the seed and the words after it that all its windows hold. The seed stands
    for the windows that start from ``start`` to ``last``; ``context`` is a hash of
    all their words. Pairs are used since a few frequent words make up much of any
    text, and long stretches would have no low hash or the same one again and again.
    Only pairs with low hashes are compared. Where a window has none among its
    first words, its first word is its seed. ``again`` marks single windows that
    equal the one a word before, as in a text of one word over and over.
    """
    reach = 2 * min_words // 3 + 1
    low = min(int((RARE / reach - 0.5) * 2**64), 2**63 - 1)
    docs = docs.select("text", "doc_id", F.xxhash64("text").alias("copy"))
    pairs = F.transform("hashes", lambda h, at: F.xxhash64(h, F.get("hashes", at + 1)))
    docs = _hashes(docs, *KEY).withColumn("n", F.size("hashes")).where(F.col("n") >= min_words).select("*", F.explode(F.array(pairs)).alias("pairs"))
    rare = F.array_compact(F.transform("pairs", lambda h, at: F.when(h < F.lit(low), at)))
    docs = docs.select("*", F.explode(F.array(rare)).alias("places"), F.filter("pairs", lambda h: h < F.lit(low)).alias("rare")).drop("pairs")
    final = F.col("n") - min_words

    def seed(start: Column, last: Column, at: Column) -> Column:
        return F.struct(start.alias("start"), last.alias("last"), at.alias("at"))

    def of_rare(pair: Column, i: Column) -> Column:
        at, start, last = F.get("places", i), F, F
        for k in range(1, NEIGHBOURS + 1):  # the nearest lower pair on each side bounds the windows
            start = start.when(F.get("rare", i - k) <= pair, F.get("places", i - k) + 1)
            last = last.when(F.get("rare", i + k) < pair, F.get("places", i + k) - reach)
        return seed(F.greatest(F.lit(0), at - (reach - 1), start), F.least(at, final, last), at)

    def between(a: Column, b: Column) -> Column:
        alone = F.transform(F.sequence(a + 1, b - reach), lambda at: seed(at, at, at))
        return F.when(b - a > reach, alone).otherwise(F.array().cast("array<struct<start: int, last: int, at: int>>"))

    gaps = F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), "places"), F.concat("places", F.array("n")), between))
    seeds = F.filter(F.concat(F.transform("rare", of_rare), gaps), lambda s: (s["start"] <= s["last"]) & (s["last"] <= final))

    def hashed(s: Column) -> Column:
        gram = F.xxhash64(F.slice("hashes", s["at"] + 1, F.lit(min_words - reach + 1)))
        context = F.xxhash64(F.slice("hashes", s["start"] + 1, s["last"] - s["start"] + min_words), s["at"] - s["start"])
        return F.struct(s["start"].alias("start"), s["last"].alias("last"), gram.alias("gram"), context.alias("context"))

    found = docs.select(*KEY, F.explode(F.array(F.transform(seeds, hashed))).alias("found"))

    def marked(s: Column, i: Column) -> Column:
        before = F.get("found", i - 1)
        again = (s["last"] == s["start"]) & (before["last"] == s["start"] - 1) & (before["start"] == before["last"]) & (s["context"] == before["context"])
        return F.struct(s.alias("s"), F.coalesce(again, F.lit(False)).alias("again"))

    marks = F.explode_outer(F.transform("found", marked)).alias("s")
    return found.select(*KEY, marks).where("s is not null").select(*KEY, "s.s.*", "s.again")


def _windows(docs: DataFrame, seeds: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, copy, start, last, content) of every single window that ``seeds`` stand for; start and last are equal."""
    spans = seeds.groupBy(F.struct(*KEY).alias("key")).agg(F.collect_set(F.struct("start", "last")).alias("spans"))
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("copy")).alias("of"), "text")
    joined = texts.join(stored(spans).hint("merge"), F.col("of") == F.col("key"))
    starts = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["last"]))))
    content = lambda at: F.struct(at.alias("start"), at.alias("last"), F.xxhash64(F.slice("hashes", at + 1, F.lit(min_words))).alias("content"))
    found = _hashes(joined, "key", "spans").select("key.*", F.explode_outer(F.transform(starts, content)).alias("w"))
    return found.select(*KEY, "w.*")


def _later(places: DataFrame, firsts: DataFrame, same: list[str], min_words: int) -> DataFrame:
    """(doc_id, copy, start, end): the words of ``places`` that agree in ``same`` with an earlier place, its own words left out."""
    own = (F.col("first.copy") == F.col("copy")) & F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
    start = F.when(own, F.greatest("start", F.col("first.start") + min_words)).otherwise(F.col("start"))
    found = places.join(stored(firsts.where("n > 1").select(*same, "first")), same).where(~own | (F.col("start") != F.col("first.start")))
    return found.select(*KEY, start.alias("start"), (F.col("last") + min_words - 1).alias("end"))


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, copy, start, end): runs of words, both ends included, that stood in an earlier place.

    A passage repeats if ``min_words`` words in a row or more occur again,
    wherever it starts or ends within lines; white space does not count. Places
    with the same seed are joined. Where all words around the seed agree too, they
    repeat as a whole; of those that differ, one place of each kind is compared
    window by window, which extends the match to its last word on both sides. The
    first place by doc_id, text hash and word stays. ``copy`` is the text's hash:
    rows that agree in id and text count as one document.
    """
    all_seeds = stored(_seeds(docs, min_words))
    end = F.col("start") + min_words - 1
    again = all_seeds.where("again").select(*KEY, end.alias("start"), end.alias("end"))
    seeds = all_seeds.where("not again").drop("again")
    grams = seeds.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    likely = stored(seeds.join(stored(grams.select("gram")), "gram", "left_semi"))
    first = F.min(F.struct(*KEY, "start", "last")).alias("first")
    firsts = stored(likely.groupBy("gram", "context").agg(first, F.count(F.lit(1)).alias("n")))
    mixed = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    differing = firsts.join(stored(mixed.select("gram")), "gram", "left_semi").select("first.*")
    windows = stored(_windows(docs, differing, min_words))
    first_windows = windows.groupBy("content").agg(first, F.count(F.lit(1)).alias("n"))
    later = _later(likely, firsts, ["gram", "context"], min_words).union(_later(windows, first_windows, ["content"], min_words)).union(again)
    order = Window.partitionBy(*KEY).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.where("start <= end").withColumn("new", (F.coalesce(reach, F.lit(-2)) < F.col("start") - 1).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*KEY, "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def _kept(text: Column, runs: Column) -> Column:
    """``text`` without the words in ``runs`` and the white space before them; the stretches between runs are joined."""
    words = F.regexp_extract_all(text, F.lit(r"\s*\S+(?:\s+\z)?"), F.lit(0))

    def between(pieces: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), F.transform(runs, lambda r: r["end"]))
        starts = F.concat(F.transform(runs, lambda r: r["start"]), F.array(F.size(pieces)))
        return F.array_join(F.flatten(F.zip_with(ends, starts, lambda e, s: F.slice(pieces, e + 2, s - e - 1))), "")

    kept = F.element_at(F.transform(F.array(words), between), 1)  # the words are extracted once
    return F.when(runs[0]["start"] == 0, F.regexp_replace(kept, r"\A\s+", "")).otherwise(kept)


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with the column ``text`` rid of repeated runs, and a last column ``removed`` with the runs.

    Runs give the first and last word, counted from 0.

    All rows and columns stay. Texts without repeats, null and empty texts are
    unchanged, with ``removed`` null; a text that is all repeats becomes empty.
    Existing columns named ``removed`` are replaced.
    """
    runs = repeated_runs(docs, min_words).groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    runs = stored(runs.select(F.struct(*KEY).alias("key"), "runs"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    key = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("copy"))
    joined = rows.join(runs.hint("merge"), key == F.col("key"), "left")
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(_kept(F.col("row.text"), F.col("runs")))
    columns = [text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed"]
    return joined.select(*columns, F.col("runs").alias("removed"))
