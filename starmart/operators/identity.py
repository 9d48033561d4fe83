"""Surrogate keys for appended rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_identity(df: DataFrame, name: str, offset: int = 0) -> DataFrame:
    """Add a unique, non-negative 64-bit key that starts at ``offset``.

    Values come from the partition index and the row position inside the
    partition, so no shuffle or single-task numbering is needed.  They are
    unique but not consecutive; a later append passes ``max + 1`` of the
    stored keys as its offset and continues after them.
    """
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(int(offset)))


def next_identity(table: DataFrame, name: str) -> int:
    """``max(name) + 1`` over stored rows, or 0 for an empty table."""
    m = table.agg(F.max(name).alias("m")).first()["m"]
    return 0 if m is None else int(m) + 1
