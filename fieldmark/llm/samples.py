"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """(doc_id, text, label, weight) of at most ``size`` documents of each class.

    Rows are taken in the order of a hash of doc_id, so that reruns agree.
    Labels other than 0 and 1 are ignored. A row's weight is the number of labels
    of its class that it stands for, so that classes keep their shares. The sample has at most 2 * size
    short rows before it meets the texts, which bounds its broadcast.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).where("id is not null")
    order = F.xxhash64("id")
    picked = [known.where(F.col("label") == c).orderBy(order, "id").limit(size) for c in (0, 1)]
    weights = known.groupBy("label").agg(F.greatest(F.lit(1.0), F.count(F.lit(1)) / size).alias("weight")).where("label in (0, 1)")
    sample = F.broadcast(picked[0].unionByName(picked[1]).join(F.broadcast(weights), "label"))
    return docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("id")).select("doc_id", "text", "label", "weight")
