"""Byte-pair encoding of whole texts into token ids, and back.

A word's letters are parts of a row, and a second row holds the rank of joining
each part with the next. The least rank is looked up, its boundary deleted and
the two ranks beside it renewed, until no part can be joined. Both rows stay
contiguous, which is fastest for words of usual length; very long ones keep
their joins in a heap instead. Words are encoded once and then looked up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

#: Words of more parts than this are joined from a heap.
SHORT_WORD = 200
#: Words whose ids a worker process keeps.
KEPT_WORDS = 1_000_000
#: Rows whose ids are sent back at once.
ROWS = 500
END = "</w>"
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordBpe(dict):
    """A tokenizer of lower-cased words with word ends, from the text of its JSON file; also the table of ids by word.

    White space only parts words. Special tokens inside texts are taken as such,
    as the file asks.
    """

    def __init__(self, source: str):
        super().__init__()
        entry = json.loads(source)
        self.ids: dict[str, int] = entry["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(entry["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in entry["added_tokens"]}
        self.tokens = np.empty(1 + max(*self.ids.values(), *self.special.values()), object)
        for token, i in (self.ids | self.special).items():
            self.tokens[i] = token
        self.parting = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()

    def join(self, parts: list[str]) -> list[str]:
        """``parts`` after all joins, the least rank first and the leftmost among equals."""
        if len(parts) > SHORT_WORD:
            return self._join_long(parts)
        rank = lambda i: self.ranks.get((parts[i], parts[i + 1]), NEVER)
        ranks = [rank(i) for i in range(len(parts) - 1)]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(at)
            if at:
                ranks[at - 1] = rank(at - 1)
        return parts

    def _join_long(self, parts: list[str | None]) -> list[str]:
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        heap = [(self.ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            right = after[at]
            if parts[at] is None or right == len(parts) or self.ranks.get((parts[at], parts[right])) != rank:
                continue  # one of the two has been joined with another part since
            parts[at] += parts[right]
            parts[right] = None
            after[at] = end = after[right]
            if end < len(parts):
                before[end] = at
            for left, next_ in ((before[at], at), (at, end)):
                if left >= 0 and next_ < len(parts) and (found := self.ranks.get((parts[left], parts[next_]))) is not None:
                    heappush(heap, (found, left))
        return [p for p in parts if p is not None]

    def _word(self, word: str) -> bytes:
        """Ids of a word that is not yet in the table; what it shares with other words is looked up."""
        if word.isascii() and word.isalpha():
            return self[word.lower()] if word != word.lower() else self._piece([*word])
        if word[-1:] in (".", ",") and word[-2:-1].isalnum():
            return self[word[:-1]] + self[word[-1]]
        found = []
        for n, part in enumerate(self.parting.split(word)):
            if n % 2:
                found.append(np.array([self.special[part]], "<i4").tobytes())
            else:
                part = normalize("NFC", part)
                part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()  # no final sigma
                pieces = PIECE.findall(part)
                found.extend([self._piece([self.letters[b] for b in word.encode()])] if pieces == [word] else map(self.__getitem__, pieces))
        return b"".join(found)

    def _piece(self, parts: list[str]) -> bytes:
        parts[-1] += END
        return np.array([self.ids[p] for p in self.join(parts)], "<i4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._word(word)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return np.frombuffer(b"".join([self[word] for word in (text or "").replace("\n", " ").split(" ")]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, word ends included, with a space between."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=1)
def _tokenizer_of(source: str) -> WordBpe:
    """One tokenizer, with its table of words, for all tasks of a worker process."""
    return WordBpe(source)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs`` (doc_id, text): its token ids and the text that they decode to.

    ``tokenizer`` is the path of a tokenizer file, which is read once and sent to
    the tasks. Null, empty and blank texts have no ids and an empty text. Repeated
    rows stay, and an empty table gives no rows. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _tokenizer_of(source.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch[at : at + ROWS]
                ids = [codec.encode(text) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(both, "doc_id long, ids array<int>, decoded string")
