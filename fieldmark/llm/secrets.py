"""Secret scan: a trigram index picks the texts in which a rule can match at all.

Each rule's regular expression is turned into a Boolean query of trigrams that
every match must contain. Posting lists hold the texts with those trigrams;
a text is scanned for a rule only if it answers the rule's query. Rules
without mandatory trigrams scan all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmark.llm.storage import stored


@dataclass(frozen=True)
class SecretRule:
    """``group`` must have ``least`` characters or more, or the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    SecretRule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
MOST_STRINGS = 64


def _strings(parsed) -> tuple[list[set[str]], set[str]]:
    """Mandatory string sets that ended within ``parsed``, and the strings that may still go on at its end."""
    done, open_ends = [], {""}
    for op, arg in parsed:
        if op is ops.LITERAL:
            part = {chr(arg).lower()}
        elif op is ops.SUBPATTERN:
            inner, part = _strings(arg[-1])
            part = None if inner else part
            done += inner
        elif op is ops.BRANCH:
            branches = [_strings(branch) for branch in arg[1]]
            part = None if any(inner for inner, _ in branches) else set().union(*(p for _, p in branches))
        elif op is ops.MAX_REPEAT and arg[:2] == (0, 1):
            inner, part = _strings(arg[2])
            part = None if inner else part | {""}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg[:8]) and len(arg) <= 8:
            part = {chr(a).lower() for _, a in arg}
        else:
            part = None
        if part and len(part) * len(open_ends) <= MOST_STRINGS:
            open_ends = {a + b for a in open_ends for b in part}
        else:
            done, open_ends = [*done, open_ends], {""}
    return done, open_ends


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """A conjunction of alternatives, each a set of lower-case trigrams that must all occur.

    Every text in which ``pattern`` matches answers the query. An empty query
    means that the pattern has no mandatory trigram.
    """
    done, last = _strings(parser.parse(pattern))
    clauses = [strings for strings in [*done, last] if min(map(len, strings)) >= 3]
    grams = [[{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(strings)] for strings in clauses]
    return [[g for g in clause if not any(other < g for other in clause)] for clause in grams]


def _answers(query: list[list[set[str]]], grams: Column) -> Column:
    has = lambda gram: F.coalesce(F.array_contains(grams, gram), F.lit(False))
    both, either = (lambda a, b: a & b), (lambda a, b: a | b)
    return reduce(both, (reduce(either, (reduce(both, map(has, sorted(g))) for g in clause)) for clause in query), F.lit(True))


def _postings(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(gram, text_key): the texts that hold each trigram of the rules' queries, in any case."""
    wanted = sorted({g for r in rules for clause in trigram_query(r.pattern) for grams in clause for g in grams})
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(F.array(*map(F.lit, wanted)), lambda g: F.contains(text, g)))
    return docs.select(F.xxhash64("text").alias("text_key"), F.explode(F.flatten(held)).alias("gram")).distinct()


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Leftmost matches that do not overlap, as array<struct<start, rank, end, kind>>; places count code points."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    group = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("match"), group.alias("part"))
    empty = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    state = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(s: Column, p: Column) -> Column:
        start = s["at"] + F.char_length(p["gap"])
        end = start + F.coalesce(F.char_length(p["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.char_length(p["part"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.array_append(s["found"], span)).otherwise(s["found"]).alias("found"))

    return F.aggregate(pieces, state, step, lambda s: s["found"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` is an array of (start, rank, end, kind), sorted by start and then by
    the rules' order, with places in code points and ``end`` exclusive. Matches of
    one rule do not overlap; those of different rules may. Null and empty texts
    have no spans. Repeated rows stay; equal texts share their postings.
    """
    postings = _postings(docs, rules).groupBy("text_key").agg(F.collect_list("gram").alias("grams"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("key"))
    texts = texts.join(stored(postings).hint("merge"), F.col("key") == F.col("text_key"), "left")
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    found = [
        F.when(_answers(trigram_query(r.pattern), F.col("grams")) & F.col("text").rlike(r.pattern), _spans(F.col("text"), r, n)).otherwise(none)
        for n, r in enumerate(rules)
    ]
    return texts.select("doc_id", F.array_sort(F.flatten(F.array(*found))).alias("spans"))
