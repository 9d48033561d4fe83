"""What follows what within listening sessions: track transitions and artist rank.

Both order plays inside a session with the skew-safe previous-row operator,
so a very long session is spread over several tasks.  PageRank iterates on
DataFrames: each round joins the current ranks to the weighted edges and
sums contributions per target; the dangling mass and the convergence gap
are single numbers brought to the driver.  Lineage is cut every round with
``checkpoint`` into the shared checkpoint folder.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sequence import with_previous
from starmart.plans.reports import dedup_events, is_play
from starmart.session import ensure_checkpoint_dir

DAMPING = 0.85
MAX_ROUNDS = 300
TOLERANCE = 1e-9

NEXT_TRACK_TRANSITIONS_SQL = """
WITH p AS (
  SELECT session_id, item_in_session, ts, artist, song FROM (
    SELECT ts, user_id, session_id, item_in_session, page, auth, method, status, level, first_name, last_name,
           gender, location, registration, user_agent, artist, song, length
    FROM listen_events GROUP BY ALL) WHERE page = 'NextSong'),
o AS (SELECT session_id, artist, song,
             LAG(artist) OVER w AS from_artist, LAG(song) OVER w AS from_song,
             ROW_NUMBER() OVER w AS rn
      FROM p WINDOW w AS (PARTITION BY session_id
                          ORDER BY item_in_session NULLS FIRST, ts NULLS FIRST, artist NULLS FIRST, song NULLS FIRST))
SELECT from_artist, from_song, artist AS to_artist, song AS to_song, COUNT(*) AS transitions,
       COUNT(DISTINCT session_id) AS sessions
FROM o WHERE rn > 1 GROUP BY 1, 2, 3, 4
"""


def next_track_transitions(events: DataFrame) -> DataFrame:
    """Counts of (track, next track) within sessions, after removing repeated deliveries.

    Plays are ordered by item_in_session, ts, artist and song, ascending
    with NULLs first.
    """
    plays = dedup_events(events).where(is_play()).select("session_id", "item_in_session", "ts", "artist", "song")
    order = ["item_in_session", "ts", "artist", "song"]
    prev = with_previous(
        plays.withColumn("__one", F.lit(1)), ["session_id"], order, ["artist", "song", "__one"]
    )
    pairs = prev.where(F.col("prev___one").isNotNull())
    return pairs.groupBy(
        F.col("prev_artist").alias("from_artist"),
        F.col("prev_song").alias("from_song"),
        F.col("artist").alias("to_artist"),
        F.col("song").alias("to_song"),
    ).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("session_id").alias("sessions"))


def plays_per_artist(songplays: DataFrame) -> DataFrame:
    """Fact rows per (session, start_time, artist), of every row with an artist."""
    with_artist = songplays.where(F.col("artist_id").isNotNull())
    return with_artist.groupBy("session_id", "start_time", "artist_id").agg(F.count(F.lit(1)).alias("n"))


def artist_edges(counts: DataFrame) -> DataFrame:
    """Weighted artist graph: w(a, b) over adjacent distinct start times of a session.

    From ``plays_per_artist``: an edge between adjacent times weighs
    n(a at t1) * n(b at t2), which is the number of fact-row pairs without
    listing them.
    """
    counts = counts.where(F.col("session_id").isNotNull())
    times = counts.select("session_id", "start_time").distinct()
    links = with_previous(times, ["session_id"], ["start_time"], ["start_time"]).where(
        F.col("prev_start_time").isNotNull()
    )
    src = counts.select(
        "session_id", F.col("start_time").alias("t1"), F.col("artist_id").alias("src"), F.col("n").alias("n1")
    )
    dst = counts.select(
        "session_id", F.col("start_time").alias("t2"), F.col("artist_id").alias("dst"), F.col("n").alias("n2")
    )
    step = links.select("session_id", F.col("prev_start_time").alias("t1"), F.col("start_time").alias("t2"))
    return (
        step.join(src, ["session_id", "t1"])
        .join(dst, ["session_id", "t2"])
        .groupBy("src", "dst")
        .agg(F.sum(F.col("n1") * F.col("n2")).cast("long").alias("w"))
    )


@contextmanager
def _partitioning_is_kept(spark: SparkSession):
    """Checkpoints keep the partitioning of their rows only when it is planned ahead."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def artist_transition_rank(songplays: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of artists over the transition graph; ranks sum to 1.

    r(b) = (1-d)/N + d * (sum over a with W(a) > 0 of r(a) w(a,b) / W(a)
    + sum over dangling a of r(a) / N).
    """
    spark = songplays.sparkSession
    ensure_checkpoint_dir(spark)
    counts = plays_per_artist(songplays).checkpoint()
    nodes = counts.select(F.col("artist_id").alias("node")).distinct().checkpoint()
    n = nodes.count()
    edges = artist_edges(counts).checkpoint()
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").cast("long").alias("out_weight"))
    nodes = nodes.join(out_w, "node", "left").select("node", F.coalesce("out_weight", F.lit(0)).alias("out_weight"))
    nodes = nodes.checkpoint()
    if n == 0:
        return nodes.select(F.col("node").alias("artist_id"), F.lit(0.0).alias("rank"), "out_weight")
    probs = edges.join(out_w.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (F.col("w") / F.col("out_weight")).alias("p")
    )
    # Every round joins the edges by their source: they are dealt by it once, and only ranks move.
    with _partitioning_is_kept(spark):
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        probs = probs.repartition(parts, "src").sortWithinPartitions("src").checkpoint()
    ranks = nodes.select("node", "out_weight", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where(F.col("out_weight") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for done in range(MAX_ROUNDS + 1):
        if done == MAX_ROUNDS:
            raise RuntimeError(f"ranks did not settle in {MAX_ROUNDS} rounds")
        contrib = (
            probs.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("node", "out_weight", F.col("rank").alias("old")).join(contrib, "node", "left").select(
            "node", "out_weight", "old", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        )
        # Each round reads the previous ranks twice, so its plan would double
        # every round; a reliable checkpoint keeps every plan one round deep.
        new = new.checkpoint()
        # One pass gives the convergence gap and the next round's dangling mass.
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("gap"),
            F.coalesce(F.sum(F.when(F.col("out_weight") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = new.select("node", "out_weight", "rank")
        dangling = stats["dangling"]
        if stats["gap"] is not None and stats["gap"] < TOLERANCE:
            break
    return ranks.select(F.col("node").alias("artist_id"), "rank", "out_weight")
