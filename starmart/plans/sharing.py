"""A copy of the song plays for outside analysts that names no listener."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import replicate_if_small

LEAST_LISTENERS = 10
BLOCK = 64


def keyed_token(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a value's text in hex; without the secret, trying all values leads nowhere."""
    if not 16 <= len(secret) <= BLOCK:
        raise ValueError(f"the secret must have 16 to {BLOCK} bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def region_of(location: Column) -> Column:
    """The text after the last comma without outer spaces; NULL without a comma or text after it."""
    after = F.trim(F.substring_index(location, ",", -1))
    return F.when(F.contains(location, F.lit(",")) & (after != ""), after)


def anonymised_plays(songplays: DataFrame, k: int = LEAST_LISTENERS, secret: bytes | None = None) -> DataFrame:
    """One row per song play with a token for the listener, the full hour and the region.

    A region with fewer than ``k`` listeners becomes NULL.  By default the secret is drawn
    anew and forgotten, so tokens of two copies cannot be linked.  Pass one to keep tokens
    stable, and store it apart from the copies.  Spark's event log shows the secret as part
    of the plan: keep that log in house.  ``songplays`` is read twice and should be a stored
    table.
    """
    facts = songplays.withColumn("region", region_of(F.col("location")))
    listeners = facts.where("region is not null and user_id is not null").select("region", "user_id").distinct()
    common = listeners.groupBy("region").agg(F.count("*").alias("n")).where(F.col("n") >= k).select("region", F.col("region").alias("shown"))
    time = F.col("start_time")
    hour = F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))
    return facts.join(replicate_if_small(common), "region", "left").select(
        keyed_token(F.col("user_id"), secret or secrets.token_bytes(BLOCK)).alias("listener"),
        hour.alias("start_hour"),
        "level",
        "song_id",
        "artist_id",
        F.col("shown").alias("region"),
    )


def share_plays(songplays: DataFrame, path: str, k: int = LEAST_LISTENERS, secret: bytes | None = None) -> DataFrame:
    """Write the anonymised copy to a new folder and return it.

    Rows are sorted within files, so that their order does not give away the exact times.
    """
    copy = anonymised_plays(songplays, k, secret)
    copy.sortWithinPartitions("start_hour", "listener", "song_id").write.parquet(path)
    return songplays.sparkSession.read.parquet(path)
