"""Join strategies for a large, skewed side against a smaller side.

The song-play fact pairs every event with every catalogue record of the same
(artist, title).  One track can hold a large share of all plays, so a plain
shuffle join on that key would send all of its rows to one task.  Two plans
avoid that:

* broadcast the smaller side, but only after measuring its size exactly, so
  that what is broadcast is bounded no matter how the data grows;
* otherwise a salted shuffle join: keys found hot in a sample of the large
  side are spread over ``salt_buckets`` sub-keys, and the matching rows of the
  small side are replicated once per sub-key.

Both return exactly the rows of the plain inner equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
BROADCAST_LIMIT_CONF = "starmart.join.broadcastLimitBytes"
ROW_OVERHEAD_BYTES = 48


def measured_bytes(df: DataFrame) -> int:
    """Upper bound of the in-memory size of ``df``, measured in one aggregate pass.

    Strings count their UTF-8 bytes, other values 8 bytes, plus a fixed
    per-row overhead.
    """
    parts = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "string":
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("long"))
        else:
            parts.append(F.lit(8).cast("long"))
    row = F.lit(ROW_OVERHEAD_BYTES).cast("long")
    for p in parts:
        row = row + p
    total = df.agg(F.coalesce(F.sum(row), F.lit(0)).alias("b")).first()["b"]
    return int(total)


def broadcast_limit(spark) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def shuffled(side: DataFrame) -> DataFrame:
    """``side`` for a join that must not copy it to every machine, however small it looks.

    Planned sizes leave out the rows that an explode adds and follow compressed files, in which
    millions of equal or missing values take next to no room.
    """
    return side.hint("merge")


def replicate_if_small(dim: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Mark a dimension for broadcast when its measured size is within the limit.

    This is the replicated-dimension layout: small dimensions are copied to
    every task instead of shuffling the side they join.  A dimension above
    the limit is returned unchanged and Spark plans a shuffle join.
    """
    limit = broadcast_limit(dim.sparkSession) if limit_bytes is None else limit_bytes
    return F.broadcast(dim) if measured_bytes(dim) <= limit else dim


def hot_keys(
    big: DataFrame,
    keys: list[str],
    sample_fraction: float = 0.01,
    min_share: float = 0.001,
    max_keys: int = 1000,
    seed: int = 17,
) -> DataFrame:
    """Keys holding at least ``min_share`` of a sample of ``big``.

    The result has at most ``max_keys`` rows, so it may be broadcast.  The
    sample only chooses where to salt; it never changes the join's rows.
    """
    sample = big.select(*keys).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(*keys).count()
    total = sample.count()
    floor = max(2, int(total * min_share))
    chosen = counts.where(F.col("count") >= floor).orderBy(F.desc("count"), *keys).limit(max_keys).select(*keys)
    # Both sides of a join must salt the same keys, so the set is fixed here.
    return big.sparkSession.createDataFrame(chosen.collect(), chosen.schema)


def _row_hash(df: DataFrame) -> Column:
    """Deterministic per-row value used to pick a salt (same row, same salt on retry)."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[str],
    small_keys: list[str],
    hot: DataFrame,
    salt_buckets: int = 64,
) -> DataFrame:
    """Inner equi-join that splits hot keys of ``big`` over ``salt_buckets`` tasks."""
    hot_big = F.broadcast(hot.select(*[F.col(k).alias(f"__hot_{i}") for i, k in enumerate(big_keys)]).withColumn("__is_hot", F.lit(True)))
    cond = [F.col(k) == F.col(f"__hot_{i}") for i, k in enumerate(big_keys)]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    b = big.join(hot_big, on, "left").withColumn(
        "__salt",
        F.when(F.col("__is_hot"), F.pmod(_row_hash(big), F.lit(salt_buckets))).otherwise(F.lit(0)).cast("int"),
    ).drop("__is_hot", *[f"__hot_{i}" for i in range(len(big_keys))])

    hot_small = F.broadcast(hot.select(*[F.col(k).alias(f"__hot_{i}") for i, k in enumerate(big_keys)]).withColumn("__is_hot", F.lit(True)))
    cond_s = [F.col(k) == F.col(f"__hot_{i}") for i, k in enumerate(small_keys)]
    on_s = cond_s[0]
    for c in cond_s[1:]:
        on_s = on_s & c
    s = small.join(hot_small, on_s, "left").withColumn(
        "__salt",
        F.explode(
            F.when(F.col("__is_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("__is_hot", *[f"__hot_{i}" for i in range(len(big_keys))])

    jc = F.col("b.__salt") == F.col("s.__salt")
    for bk, sk in zip(big_keys, small_keys):
        jc = jc & (F.col(f"b.{bk}") == F.col(f"s.{sk}"))
    out = b.alias("b").join(s.alias("s"), jc, "inner")
    return out.select(
        *[F.col(f"b.{c}") for c in big.columns], *[F.col(f"s.{c}") for c in small.columns]
    )


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[str],
    small_keys: list[str],
    broadcast_limit_bytes: int | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Inner equi-join of ``big`` and ``small`` that survives a hot key.

    ``small`` is broadcast when its measured size is within the limit;
    otherwise hot keys of ``big`` are salted.  Column names of the two sides
    must not overlap.
    """
    spark = big.sparkSession
    limit = broadcast_limit(spark) if broadcast_limit_bytes is None else broadcast_limit_bytes
    if measured_bytes(small) <= limit:
        cond = None
        for bk, sk in zip(big_keys, small_keys):
            c = big[bk] == small[sk]
            cond = c if cond is None else cond & c
        return big.join(F.broadcast(small), cond, "inner")
    return salted_join(big, small, big_keys, small_keys, hot_keys(big, big_keys), salt_buckets)
