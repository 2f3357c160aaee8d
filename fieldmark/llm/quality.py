"""Quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmark.llm.boosting import Forest, fit_forest
from fieldmark.llm.samples import labelled_sample

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
STOPS = b".,;:!?"
SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~[]"


def text_statistics(text: bytes | None) -> list[float]:
    """Statistics of a whole UTF-8 text; null counts as empty."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    n, m, k = max(len(text), 1), max(len(words), 1), len(lines)
    share = [(len(text) - len(text.translate(None, chars))) / n for chars in (UPPER, DIGITS, STOPS, SYMBOLS)]
    kinds = set(words)
    ends = sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines)
    return [
        *share,
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / m,
        len(kinds) / m,
        len(kinds) / m**0.7,
        sum(map(eq, words, words[1:])) / m,
        sum(map(len, kinds)) / max(len(kinds), 1),
        max(map(len, kinds), default=0),
        len(words) / k,
        len(set(lines)) / k,
        ends / k,
        text.count(b"!!") / m,
        text.count(b" | ") / m,
    ]


def fit_quality(docs: DataFrame, labels: DataFrame, size: int = 8_000) -> Forest:
    """Fit the classifier on at most ``size`` documents of each class of ``labels.quality``.

    Only the statistics of these documents, some 20 numbers each, reach the
    Spark driver. Classes larger than ``size`` still count with all their rows.
    """

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    sample = labelled_sample(docs, labels, "quality", size)
    rows = sample.select(statistics(F.col("text").cast("binary")).alias("x"), "label", "weight").toPandas()
    width = len(text_statistics(b""))
    return fit_forest(np.array(rows["x"].tolist(), float).reshape(-1, width), rows["label"].to_numpy(float), rows["weight"].to_numpy(float))


def quality_score(forest: Forest, text: str | Column = "text") -> Column:
    """Score from 0 to 1 of a text column; higher means better. Null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1)))

    return score((F.col(text) if isinstance(text, str) else text).cast("binary"))
