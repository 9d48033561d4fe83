"""Ordered per-key sequences without gathering a key in one task.

"The previous event of the same listener" is a window ``lag``.  A plain
window partitioned by the key sends all of a key's rows to one task, which
fails when one key holds a large share of the data.  ``with_previous``
instead range-partitions on (key, order): a hot key's rows are spread over
many consecutive partitions, each bounded in size.  Each partition computes
the lag locally; the only rows that need a value from another partition are
the first rows of a key in a partition, and those take the last row of the
same key in the partition before, from a table with one row per (partition,
key) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    num_partitions: int | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><col>``: the value of ``col`` in the previous row of the same key.

    Rows are ordered by ``order`` within each key; the first row of a key
    gets NULL.  Keys must not be NULL.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("__part", F.spark_partition_id())
    # Range bounds come from a sample: both readers below must see one and the same division.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    w = Window.partitionBy("__part", *keys).orderBy(*order)
    local = ranged.select(
        "*", *[F.lag(c).over(w).alias(f"__lag_{c}") for c in cols], F.row_number().over(w).alias("__rn")
    )
    last = ranged.groupBy("__part", *keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("__last")
    )
    patch = last.select((F.col("__part") + 1).alias("__part"), *keys, "__last")
    joined = local.join(patch, ["__part", *keys], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("__rn") == 1, F.col(f"__last.{c}")).otherwise(F.col(f"__lag_{c}")).alias(f"{prefix}{c}")
            for c in cols
        ],
    )


def with_last_value(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    col: str,
    num_partitions: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """Fill ``col`` forward: each row gets the last non-NULL ``col`` at or before it, per key.

    Same layout as ``with_previous``: a local fill inside each range
    partition, then rows before a partition's first non-NULL value take the
    last non-NULL value of the same key from the partitions before, found
    in the small (partition, key) table.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = name or col
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("__part", F.spark_partition_id())
    # Range bounds come from a sample: both readers below must see one and the same division.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    w = Window.partitionBy("__part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__fill", F.last(col, ignorenulls=True).over(w))
    last = ranged.groupBy("__part", *keys).agg(F.max_by(col, F.when(F.col(col).isNotNull(), F.struct(*order))).alias("__lastv"))
    wk = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("__part", *keys, F.last("__lastv", ignorenulls=True).over(wk).alias("__carry"))
    joined = local.join(carried, ["__part", *keys], "left")
    return joined.select(
        *[c for c in df.columns if c != name], F.coalesce("__fill", "__carry").alias(name)
    )
