"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group
from fieldmark.llm import mixing, multiset_hash
from fieldmark.llm.components import connected_components
from fieldmark.llm.lines import drop_repeated_lines
from fieldmark.llm.packing import WordTokens, pack_documents, plan_sequences
from fieldmark.llm.search import exact_top_k
from fieldmark.llm.secrets import BASE_RULES, SecretRule, find_secrets, trigram_query
from fieldmark.llm.simhash import near_duplicates, simhash
from fieldmark.llm.urls import Rule, judge_urls, page_links

DOCS = "doc_id long, text string, source string, lang string, score string, `row` string, removed string"


def docs_of(spark, rows):
    """Documents with columns whose names an operator might use itself."""
    return spark.createDataFrame([(*r, *["x"] * (7 - len(r))) for r in rows], DOCS).repartition(3)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def roots(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_odd_edges(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (300, 299), (300, 299)]
    random.Random(1).shuffle(links)
    edges = spark.createDataFrame([*links, (None, 4), (5, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    nodes = {n for link in links for n in link}
    assert found == roots(nodes, links)
    assert connected_components(edges.limit(0)).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(i, 400) for i in range(6)]
    rows = [(i, t) for i, t in enumerate(base)]
    for n in range(150):
        words = base[n % 2].split()
        words[n * 2 + 3] = "changed"
        rows.append((1000 + n, " ".join(words)))
    rows += [(50, None), (51, ""), (52, " \n"), (53, "One Two"), (54, "one two"), (4, base[4]), (None, base[5]), (None, "alone here now")]
    prints = {text: plain_simhash(text) for _, text in rows}
    assert all(simhash((t or "").encode()) % 2**64 == p for t, p in prints.items())
    ids = {d: prints[t] for d, t in rows if d is not None}
    links = [(a, b) for a, b in combinations(ids, 2) if (ids[a] ^ ids[b]).bit_count() <= 3]
    root = roots(ids, links)
    found = near_duplicates(docs_of(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == root
    assert {r.component_id for r in found if r.doc_id is None} == {5, None}
    assert near_duplicates(docs_of(spark, [])).count() == 0


def test_each_group_keeps_one_document_where_ids_repeat(spark):
    a, b, c = (prose(i, 50) for i in range(3))
    rows = [(1, a), (1, a), (5, a), (5, b), (9, b), (7, c), (None, c)]
    found = one_of_each_group(spark, docs_of(spark, rows), "")
    assert found.columns == docs_of(spark, rows).columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted([(1, a), (5, b), (7, c), (None, c)], key=str)


def test_words_of_the_mix_reach_their_targets(spark):
    rng = random.Random(3)
    sources = ["b", "a", None, "é", "Z"]
    rows = [(i, prose(i, rng.randint(0, 30)), sources[i % 5] if i % 3 else "a") for i in range(3000)]
    rows += [(5000, None, "a"), (None, "no id", "b"), (7, prose(7, 10), "a"), (5001, None, "empty")]
    docs = docs_of(spark, rows)
    mix = mixing.mix_sources(docs, [[4.0, 2.0], [1.0], [2.0]], budget=1.5, most=2.0)
    found = mix.select("row.source", "row.text", "plan.source_size", "plan.target", "positions").collect()
    assert len(found) == len(rows)
    size, taken, target = {}, {}, {}
    for r in found:
        n = len((r.text or "").split())
        size[r.source] = size.get(r.source, 0) + n
        taken[r.source] = taken.get(r.source, 0) + n * len(r.positions)
        target[r.source] = r.target
        assert len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions)
    names = ["Z", "a", "b", "empty", "é", None]
    weight = dict(zip(names, [3, 1, 2, 3, 1, 2]))
    goal, budget, free = {}, 1.5 * sum(size.values()), set(names)
    while True:
        share = (budget - sum(goal.values())) / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 2 * size[s]}
        if not full:
            break
        goal.update({s: 2 * size[s] for s in full})
        free -= full
    goal.update({s: share * weight[s] for s in free})
    for s in names:
        assert target[s] == pytest.approx(goal[s])
        assert abs(taken[s] - target[s]) <= 30 + size[s] / 500
    ordered = mixing.training_order(mix)
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r.positions) for r in found)
    assert mixing.training_order(mixing.mix_sources(docs.limit(0), [[1.0]])).count() == 0


def test_positions_follow_the_schedule(spark):
    docs = docs_of(spark, [(i, "word " * 10, "s") for i in range(4000)])
    mix = mixing.mix_sources(docs, [[3.0, 0.0, 1.0]], budget=1.0, most=1.0)
    at = np.array([r.p for r in mix.select(F.explode("positions").alias("p")).collect()])
    shares = np.histogram(at, [0, 1 / 3, 2 / 3, 1])[0] / len(at)
    assert shares == pytest.approx([0.75, 0, 0.25], abs=0.01)


def test_plain_words_need_only_the_model():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = prose(3, 200) + " Upper case, and a stop."
    words = WordTokens(tokenizer)
    words["."] = np.array(tokenizer.encode(".").ids, "<u4").tobytes()
    words[","] = np.array(tokenizer.encode(",").ids, "<u4").tobytes()
    words.tokenizer = None
    assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [prose(i, i % 37) for i in range(200)] + [None, "", "É á <|endoftext|> Don't\x0bstop\x0c42 ½ 日本語", prose(9, 900)]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    found = pack_documents(docs_of(spark, rows), path, capacity=128, end_id=1, share_rows=50).collect()
    want = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, at in enumerate(range(0, len(ids), 128)):
            part = np.array(ids[at : at + 128], "<u4")
            want.append((doc_id, n, at, len(part), crc32(part.tobytes())))
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(want, key=key)
    end = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 128
    assert len(end) <= 1.05 * sum(r.length for r in found) / 128 + 1
    assert pack_documents(docs_of(spark, []), path).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plans_place_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(257, np.int64)
    lengths = np.minimum(rng.lognormal(4, 1.2, 5000).astype(int) + 1, 256)
    np.add.at(counts, lengths[: rng.integers(1, 5000)], 1)
    counts[3] += 4000 * (seed == 1)
    plan, used, seen = plan_sequences(counts, 256), {}, np.zeros(257, np.int64)
    ends = {n: [*g["rank"][1:], counts[n]] for n, g in plan.groupby("length")}
    for n, group in plan.groupby("length"):
        for row, end in zip(group.itertuples(), ends[n]):
            seen[n] += end - row.rank
            for i in range(end - row.rank):
                used.setdefault(row.sequence_id + i // row.each, []).append((row.offset + i % row.each * n, n))
    assert (seen == counts).all()
    for places in used.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= 256
    assert len(used) <= 1.02 * (counts * np.arange(257)).sum() / 256 + 2 or counts[129:].sum() > 0.97 * len(used)


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.3, 6).round(1).astype("f4").tolist()) for i in range(400)]
    rows += [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (503, []), (504, [0.5, 0.5]), (505, [0.25, -0.5]), (None, [1.0] * 6)]
    rows += [(600 + i, rows[50][1]) for i in range(30)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    queries = vectors.where("vec_id % 50 = 0 or vec_id = 504")
    good = {i: np.floor(256 * np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()}
    want = set()
    for q in [i for i in good if i % 50 == 0 or i == 504]:
        scores = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in exact_top_k(vectors, queries).collect()} == want
    assert exact_top_k(vectors.limit(0), queries.limit(0)).count() == 0


def test_blocks_spread_over_aliases_but_not_over_allowed_pages(spark):
    canonical = '<head><link href="https://x.test/bad/1" rel="canonical"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url=http://y.test/hop">'
    rows = [
        (1, "https://x.test/bad/1", None),
        (2, "http://y.test/hop", canonical),
        (3, "http://z.test/a?utm_source=c", refresh),
        (4, "http://WWW.Z.test/a#top", ""),
        (5, "https://good.test/a", canonical),
        (6, "https://clean.test/a", ""),
        (7, None, canonical),
        (8, "no host", ""),
        (6, "https://clean.test/a", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [Rule("test", "/bad/", "block"), Rule("good.test", "/", "allow")]
    found = [tuple(r) for r in judge_urls(pages, page_links(pages), rules).collect()]
    assert sorted(found, key=str) == sorted(
        [
            (1, "x.test", "/bad/1", "test/bad/", "block"),
            (2, "y.test", "/hop", None, "block"),
            (3, "z.test", "/a", None, "block"),
            (4, "www.z.test", "/a", None, "block"),
            (5, "good.test", "/a", "good.test/", "allow"),
            (6, "clean.test", "/a", None, "allow"),
            (6, "clean.test", "/a", None, "allow"),
            (7, "", "", None, "allow"),
            (8, "", "", None, "allow"),
        ],
        key=str,
    )


def test_blocks_over_random_links_equal_brute_force(spark):
    rng = random.Random(12)
    urls = [f"https://h{i % 7}.test/{'bad' if i % 23 == 0 else 'good' if i % 11 == 0 else 'p'}/i.php?id={i}" for i in range(150)]
    links = {i: rng.randrange(150) for i in rng.sample(range(150), 90)}
    html = lambda i: f'<link rel="canonical" href="{urls[links[i]]}">' if i in links else "<p>"
    pages = spark.createDataFrame([(i, u, html(i)) for i, u in enumerate(urls)], "page_id long, url string, html string").repartition(4)
    root = roots(range(150), links.items())
    blocked = {root[i] for i, u in enumerate(urls) if "/bad/" in u}
    rules = [Rule(f"h{n}.test", f"/{path}/", verdict) for n in range(7) for path, verdict in (("bad", "block"), ("good", "allow"))]
    want = {i: "block" if root[i] in blocked and "/good/" not in u else "allow" for i, u in enumerate(urls)}
    assert 10 < sum(v == "block" for v in want.values()) < 140
    assert {r.page_id: r.verdict for r in judge_urls(pages, page_links(pages), rules).collect()} == want
    assert judge_urls(pages.limit(0), page_links(pages.limit(0)), rules).count() == 0


def test_relative_links_are_resolved_against_their_page(spark):
    from urllib.parse import urljoin

    base = "https://x.test/a/b/c?q=1"
    targets = ["/new", "//y.test/p", "d", "d/../e?x=/../y", "../up", "../../../top", "./", "..", "?z=2", "/login?to=http://z.test/", "http://z.test/"]
    rows = [(u, f'<meta http-equiv="refresh" content="0; url={t}">', urljoin(u, t)) for u in (base, "http://x.test") for t in targets]
    pages = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "page_id long, url string, html string, want string")
    for page in pages.collect():
        found = {r.target for r in page_links(pages.where(F.col("page_id") == page.page_id)).collect()}
        assert page.want in found, (page, found)
    kept = spark.createDataFrame([(1, "http://www.x.test/i.php?utm_source=a&id=1&gclid=z#top", "")], "page_id long, url string, html string")
    assert [r.target for r in page_links(kept).collect()] == ["https://x.test/i.php?id=1"]
    other = pages.limit(1).withColumn("html", F.lit('<link rel="canonical" href="mailto:a">'))
    assert [r.target for r in page_links(other).collect()] == ["https://x.test/a/b/c?q=1"]


def test_fingerprints_ignore_order_and_follow_edits(spark):
    a, b, c = prose(1, 60), prose(2, 60), "Short. Words here! " + prose(3, 20)
    texts = ["\n".join(p) for p in ([a, b, c], [c, a, b], [a, b])] + [c, "", None, a + "."]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    p = [r.f for r in frame.select("i", multiset_hash.fingerprint(F.col("text")).alias("f")).orderBy("i").collect()]
    assert p[0] == p[1] != p[2] and p[4] == p[5] and len({str(x) for x in p}) == 5
    pair = spark.createDataFrame([(p[0], p[2], p[3], p[4])], "all array<long>, ab array<long>, c array<long>, none array<long>")
    like = multiset_hash.likeness
    row = pair.select(
        multiset_hash.insert(F.col("ab"), F.col("c")).alias("added"),
        multiset_hash.delete(F.col("all"), F.col("c")).alias("taken"),
        like(F.col("all"), F.col("all")).alias("same"),
        like(F.col("all"), F.col("c")).alias("part"),
        like(F.col("ab"), F.col("c")).alias("other"),
        like(F.col("ab"), F.col("none")).alias("none"),
    ).first()
    assert row.added == p[0] and row.taken == p[2]
    assert row.same == 1 and row.part > 0.5 > 0.3 > row.other and row.none == 0


def colliding_texts():
    """Two printable texts of 16 bytes with the same xxhash64 under Spark's seed 42, made up for the test."""
    mask, p1, p2 = 2**64 - 1, 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F
    rotl = lambda x, r: (x << r | x >> (64 - r)) & mask
    mix = lambda k: rotl(k * p2 & mask, 31) * p1 & mask
    unmix = lambda m: rotl(m * pow(p1, -1, 2**64) & mask, 33) * pow(p2, -1, 2**64) & mask
    half = lambda b: (rotl((42 + 0x27D4EB2F165667C5 + 16) & mask ^ mix(int.from_bytes(b, "little")), 27) * p1 + 0x85EBCA77C2B2AE63) & mask
    first, second = b"abcdefgh", b"ijklmnop"
    goal, rng = half(first) ^ mix(int.from_bytes(second, "little")), random.Random(1)
    while True:
        start = bytes(rng.choices(b"abcdefghijklmnopqrstuvwxyz", k=8))
        end = unmix(goal ^ half(start)).to_bytes(8, "little")
        if all(33 <= c < 127 for c in end):
            return (first + second).decode(), (start + end).decode()


def test_texts_that_collide_in_one_hash_have_different_fingerprints(spark):
    a, b = colliding_texts()
    assert a != b and xxhash.xxh64_intdigest(a, 42) == xxhash.xxh64_intdigest(b, 42)
    row = spark.createDataFrame([(a, b)], "a string, b string").select(*(multiset_hash.fingerprint(F.col(c)).alias(c) for c in "ab")).first()
    assert row.a[:33] == row.b[:33] and row.a[33:] != row.b[33:]


def plain_spans(text):
    found = []
    for order, (kind, pattern, group, least) in enumerate(
        [
            ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
            ("access", r"AKIA[A-Z0-9]+", 0, 16),
            ("hex", r"[0-9a-f]+", 0, 32),
        ]
    ):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text or "", re.A) if len(m[group]) >= least]
    return sorted(found)


def test_secret_spans_equal_a_plain_scan(spark):
    # Invented credentials.
    parts = ["password=hunter2hunter2", "Token : 'abc'", 'API_KEY="a1b2c3d4e5"', "AKIA" + "Q7" * 8, "AKIAAKIA1", "deadbeef" * 5, "é日 ", "\n", "😀", "secret=token=aaaaaaaaaa"]
    rng = random.Random(4)
    texts = ["".join(rng.choices([*parts, " and ", "passwd"], k=rng.randint(0, 12))) for _ in range(300)] + [None, ""]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    found = find_secrets(docs_of(spark, rows), BASE_RULES).collect()
    key = lambda x: (x[0] is None, x)
    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in found), key=key) == sorted(((i, plain_spans(t)) for i, t in rows), key=key)


def test_trigram_queries_hold_for_every_match():
    assert trigram_query(r"[0-9a-f]{32,}") == []
    assert trigram_query(r"AKIA[A-Z0-9]{12,}") == [[{"aki", "kia"}]]
    assert trigram_query(r"(abc|de)x?fgh") == [[{"abc", "bcf", "cfg", "fgh"}, {"abc", "bcx", "cxf", "xfg", "fgh"}, {"def", "efg", "fgh"}, {"dex", "exf", "xfg", "fgh"}]]
    assert trigram_query(r"a.*bcd+e") == []
    assert SecretRule("any", "x").least == 1


def plain_repeats(rows, least):
    """Lines of passages of ``least`` words that stood earlier, by comparing all windows."""
    windows, gone = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = [(i, x.strip()) for i, x in enumerate(text.split("\n")) if x.split()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(x.split()) for _, x in lines[a : b + 1]) >= least:
                    key = tuple(x for _, x in lines[a : b + 1])
                    place = (doc_id, lines[a][0], lines[b][0])
                    first = windows.setdefault(key, place)
                    if first != place:
                        start = max(place[1], first[2] + 1) if first[0] == doc_id else place[1]
                        gone.setdefault(doc_id, set()).update(range(start, place[2] + 1))
    return gone


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [prose(100 + i, rng.choice([1, 3, 6, 12])) for i in range(40)]
    rows = []
    for i in range(60):
        at = rng.randrange(30)
        own = [prose(1000 * i + j, 5) for j in range(4)]
        rows.append((i, "\n".join([*own[:2], *pool[at : at + rng.randint(1, 8)], "", *own[2:]])))
    gone = plain_repeats(rows, 15)
    odd = [(900, None), (901, ""), (5, rows[5][1]), (902, "a b\n\n\nc")]
    found = drop_repeated_lines(docs_of(spark, rows + odd), min_words=15).collect()
    assert len(found) == len(rows + odd) and len(gone) > 20
    want = {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone.get(i, ()) or not x.split()) for i, t in rows}
    squeeze = lambda text: [x for x in text.split("\n") if x]
    for r in found:
        if r.doc_id < 900:
            assert squeeze(r.text) == squeeze(want[r.doc_id])
        else:
            assert r.text == dict(odd)[r.doc_id] and r.removed is None
    assert drop_repeated_lines(docs_of(spark, [])).count() == 0


def test_passages_inside_lines_are_removed_to_the_word(spark):
    rng = random.Random(9)
    pool = prose(1, 400).split()
    rows = [(0, " ".join(pool[:9]) + "\n" + prose(2, 9))]
    for i in range(1, 60):
        words = prose(10 + i, 20).split()
        for _ in range(2):
            at, cut = rng.randrange(380), rng.randrange(20)
            words[cut:cut] = pool[at : at + rng.randint(8, 60)]
        rows.append((i, "".join(w + rng.choice("     \n") for w in words)))
    rows += [(70, "same " * 90), (71, "same " * 20 + "end"), (72, rows[5][1]), (73, rows[5][1] + prose(3, 4))]
    seen, want = {}, {}
    for i, text in rows:
        words, gone = text.split(), set()
        for at in range(len(words) - 14):
            first = seen.setdefault(tuple(words[at : at + 15]), (i, at))
            if first != (i, at):
                gone.update(range(max(at, first[1] + 15) if first[0] == i else at, at + 15))
        want[i] = [w for n, w in enumerate(words) if n not in gone]
    assert sum(len(want[i]) < len(t.split()) for i, t in rows) > 40
    assert {r.doc_id: r.text.split() for r in drop_repeated_lines(docs_of(spark, rows), min_words=15).collect()} == want


def plain_fingerprint(text):
    """Lanes added up one by one, from the texts' own hashes."""
    units = [u.strip(" ") for p in (text or "").split("\n") for u in [*re.split(r"(?<=[.!?]) ", p), p]]
    units = [u.encode() for u in units if u.strip(" ")]
    second = xxhash.xxh64_intdigest((1).to_bytes(4, "little"), 42)
    lanes = []
    for seed in (42, second):
        hashes = [xxhash.xxh64_intdigest(u, seed) for u in units]
        lanes += [[sum(h >> b & 1 for h in hashes) for b in (j + 32, j)] for j in range(32)]
    return len(units), [n for pair in lanes for n in pair]


def plain_likeness(a, b):
    if a == b:
        return 1.0
    x, y = ([2 * n - count for n in lanes] for count, lanes in (a, b))
    size = sum(v * v for v in x) * sum(v * v for v in y)
    return min(1.0, max(0.0, sum(map(lambda p, q: p * q, x, y)) / size**0.5)) if size else 0.0


def test_edited_texts_take_the_next_documents_start(spark, tmp_path):
    from fieldmark.llm.jobs import edited_fingerprints

    texts = {i * 3: ". ".join(prose(i * 10 + j, i % 9) for j in range(i % 5)) + "é😀\n" * (i % 4) for i in range(50)} | {200: None}
    rows = [*texts.items(), (30, texts[30]), (200, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    order = sorted(texts, reverse=True)
    want = {}
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        own, changed, next_ = map(plain_fingerprint, (text, edited, other))
        digits = lambda f: f"{f[0]:016x}" + "".join(f"{n:08x}" for n in f[1])
        want[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), digits(own), digits(changed), plain_likeness(own, changed), plain_likeness(own, next_))
    found = edited_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    for r in found:
        assert tuple(r)[1:5] == want[r.doc_id][:4] and tuple(r)[5:] == pytest.approx(want[r.doc_id][4:])
