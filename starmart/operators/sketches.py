"""Approximate and sampled statistics of listening.

Distinct counts use HLL sketches (``hll_sketch_agg``, log2 K = 14, about
0.8% relative standard error, exact for small sets); quantiles use Spark's
``percentile_approx`` with a rank error of 1/accuracy.  Both aggregate
partially on the map side and merge small fixed-size states, so a hot day,
track or listener costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import nonempty
from starmart.functions.timeparts import epoch_ms_to_timestamp, month_start, utc_date
from starmart.plans.reports import is_play

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000
SESSION_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(col) -> F.Column:
    """HLL estimate of the number of distinct non-NULL values."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)), F.lit(0)).cast("long")


def approx_daily_listeners(events: DataFrame) -> DataFrame:
    """Estimated distinct logged-in listeners per UTC day, one sketch per day."""
    return (
        events.where(nonempty("user_id"))
        .groupBy(utc_date("ts").alias("day"))
        .agg(approx_distinct("user_id").alias("listeners_est"))
    )


def approx_track_reach(songplays: DataFrame) -> DataFrame:
    """Per song_id of the fact: exact plays and estimated distinct listeners."""
    return songplays.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), approx_distinct("user_id").alias("listeners_est")
    )


def approx_distinct_tracks_per_user(events: DataFrame) -> DataFrame:
    """Per listener: exact plays and estimated distinct (artist, song) tracks."""
    track = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), F.xxhash64("artist", "song"))
    return (
        events.where(is_play() & nonempty("user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays"), approx_distinct(track).alias("tracks_est"))
    )


def approx_session_quantiles(events: DataFrame, quantiles=SESSION_QUANTILES) -> DataFrame:
    """Quantiles of session size and duration for paid, free and all sessions.

    Sessions are grouped by session_id as in the session summary; one
    rollup computes the per-level groups and the overall group together.
    """
    sessions = events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.floor((F.max("ts") - F.min("ts")) / 1000).cast("long").alias("duration_s"),
        F.when(F.bool_or(F.col("level") == "paid"), "paid").otherwise("free").alias("level_group"),
    )
    qs = list(quantiles)
    agg = sessions.rollup("level_group").agg(
        F.percentile_approx("events", qs, QUANTILE_ACCURACY).alias("eq"),
        F.percentile_approx("duration_s", qs, QUANTILE_ACCURACY).alias("dq"),
    )
    rows = agg.select(
        F.coalesce("level_group", F.lit("all")).alias("level_group"),
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"),
        "eq",
        "dq",
    )
    return rows.select(
        "level_group",
        F.col("q").cast("double").alias("q"),
        F.element_at("eq", F.col("i") + 1).cast("long").alias("events_q"),
        F.element_at("dq", F.col("i") + 1).cast("long").alias("duration_s_q"),
    )


def approx_listen_length_quantiles(events: DataFrame) -> DataFrame:
    """p50, p90 and p99 of reported track length per level and UTC month."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        events.where(is_play() & F.col("length").isNotNull())
        .groupBy("level", month_start(epoch_ms_to_timestamp("ts")).alias("month"))
        .agg(q.alias("p"))
        .select(
            "level",
            "month",
            F.col("p")[0].cast("double").alias("p50"),
            F.col("p")[1].cast("double").alias("p90"),
            F.col("p")[2].cast("double").alias("p99"),
        )
    )


def approx_heavy_tracks(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``share`` of all plays.

    Counts per (artist, song) are exact (partial aggregation), so every track
    above the share is reported with its true count; the cut is set at three
    quarters of the share to keep borderline tracks.
    """
    per_track = events.where(is_play()).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays_est"))
    total = per_track.agg(F.coalesce(F.sum("plays_est"), F.lit(0)).alias("n")).first()["n"]
    return per_track.where(F.col("plays_est") >= F.lit(0.75 * share * total))


def approx_hot_key_report(events: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played join keys with their catalogue records and the fact rows they make."""
    per_key = events.where(is_play()).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays_est"))
    top = per_key.orderBy(F.desc("plays_est"), F.asc_nulls_last("artist"), F.asc_nulls_last("song")).limit(k)
    records = catalogue.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song")).agg(
        F.count(F.lit(1)).alias("catalogue_records")
    )
    return (
        top.join(records, ["artist", "song"], "left")
        .select(
            "artist",
            "song",
            "plays_est",
            F.coalesce("catalogue_records", F.lit(0)).cast("long").alias("catalogue_records"),
        )
        .withColumn("fact_rows_est", F.col("plays_est") * F.col("catalogue_records"))
    )


def sampled_hourly_plays(events: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Plays per (level, hour) estimated from a Bernoulli sample of events."""
    sample = events.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (
        sample.where(is_play())
        .groupBy("level", F.hour(epoch_ms_to_timestamp("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("sampled"))
        .withColumn("plays_est", F.round(F.col("sampled") / F.lit(fraction)).cast("long"))
    )


SAMPLE_COLUMNS = ["ts", "user_id", "session_id", "item_in_session", "page", "level", "artist", "song", "length", "received_at"]


def sample_plays_per_listener(events: DataFrame, k: int = 20, seed: int = 11, buckets: int = 64) -> DataFrame:
    """Up to ``k`` plays per listener, drawn uniformly without replacement.

    Each play's key is a seeded hash of its columns and copy number, so the
    same input gives the same rows however it is partitioned; a listener's
    sample is its ``k`` smallest keys.  They are found in two rounds so no task holds all of a
    listener's plays: first the ``k`` smallest within each of ``buckets``
    key ranges, then the ``k`` smallest of those at most ``buckets * k``.
    """
    plays = events.where(is_play() & nonempty("user_id")).select(*SAMPLE_COLUMNS)
    copies = plays.groupBy(*SAMPLE_COLUMNS).agg(F.count("*").cast("int").alias("__copies"))
    plays = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    plays = plays.withColumn("__r", F.xxhash64(F.lit(seed), "__copy", *SAMPLE_COLUMNS))
    plays = plays.withColumn("__b", F.pmod(F.xxhash64("__r"), F.lit(buckets)))
    w1 = Window.partitionBy("user_id", "__b").orderBy("__r")
    first = plays.withColumn("__n", F.row_number().over(w1)).where(F.col("__n") <= k)
    w2 = Window.partitionBy("user_id").orderBy("__r")
    return first.withColumn("__n", F.row_number().over(w2)).where(F.col("__n") <= k).select(*SAMPLE_COLUMNS)
