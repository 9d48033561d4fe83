"""Bounded samples of labelled documents for classifiers that train on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the fold that no classifier may learn from, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows_per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc, text, label)`` of up to ``rows_per_class`` usable documents of each class.

    The sample is drawn by hash of the id, so it is the same on every run.  Only
    its ids are sent to the tasks that read the texts.
    """
    named = labels.select(F.col(id_col).alias("doc"), F.col(label).cast("int").alias("label")).where("label is not null")
    chosen = [
        named.where(usable & (F.col("label") == value)).orderBy(F.xxhash64("doc"), "doc").limit(rows_per_class)
        for value in (0, 1)
    ]
    ids = F.broadcast(chosen[0].unionAll(chosen[1]))
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(ids, "doc")
