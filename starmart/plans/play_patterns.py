"""What the order and timing of plays tell: skipped tracks and automated listening.

Both reports look at neighbouring plays of a session or listener.  The neighbours come
from ``operators.sequence``, so no session or listener is gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.conversions import nonempty
from starmart.functions.timeparts import epoch_ms_to_timestamp, utc_date
from starmart.operators.sequence import with_previous
from starmart.plans.reports import dedup_events, is_play

TRACK_SKIP_RATES_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (received_at) FROM listen_events WHERE page = 'NextSong'),
n AS (SELECT artist, song, length, ts, (SELECT min(q.ts) FROM p q WHERE q.session_id = p.session_id AND q.ts > p.ts) AS next_ts FROM p)
SELECT artist, song, count(*) AS plays, count(*) FILTER (WHERE (next_ts - ts) / 1000.0::DOUBLE < length) AS skips,
       count(*) FILTER (WHERE (next_ts - ts) / 1000.0::DOUBLE < length) / count(*) AS skip_rate
FROM n WHERE next_ts IS NOT NULL AND length > 0 AND NOT isnan(length) GROUP BY ALL
"""

LEAST_PLAYS = 50
"""With fewer plays, no listener is judged."""

SIGNALS = {"busiest_day_hours": 20, "top_track_share": 0.5, "even_gap_share": 0.5, "parallel_share": 0.1}
"""Values from which a figure speaks for a machine."""

SIGNALS_NEEDED = 2


def track_skip_rates(events: DataFrame) -> DataFrame:
    """Share of each track's plays that the next play of the session cut short.

    The last play of a session is left out, because nothing tells how long it was heard,
    and so is a play without a usable length.
    """
    plays = dedup_events(events.where(is_play())).select("session_id", "ts", "artist", "song", "length")
    moments = plays.select("session_id", "ts", (-F.col("ts")).alias("backwards")).where("session_id is not null").distinct()
    followed = with_previous(moments, ["session_id"], ["backwards"], ["ts"], prefix="next_").where("next_ts is not null")
    timed = plays.where((F.col("length") > 0) & ~F.isnan("length")).join(followed.drop("backwards"), ["session_id", "ts"])
    # Dividing whole milliseconds gives the double nearest to the gap, which a length of equal seconds also is.
    skipped = (F.col("next_ts") - F.col("ts")) / 1000 < F.col("length")
    counts = timed.groupBy("artist", "song").agg(F.count("*").alias("plays"), F.count_if(skipped).alias("skips"))
    return counts.withColumn("skip_rate", F.col("skips") / F.col("plays"))


def artificial_streams(events: DataFrame) -> DataFrame:
    """Listeners with ``LEAST_PLAYS`` plays or more, and whether these look automated.

    Four figures each speak for a machine from the value in ``SIGNALS``: hours of one UTC
    date with plays, share of the most played track, share of the most frequent gap (in
    whole seconds) between plays, and share of plays that start in another session while
    the play before is still running.  One alone can have a harmless reason, such as a
    shared account; ``automated`` needs ``SIGNALS_NEEDED`` of them.
    """
    plays = dedup_events(events.where(is_play() & nonempty()))
    plays = plays.select("user_id", "ts", "session_id", "item_in_session", "artist", "song", F.nanvl("length", F.lit(0.0)).alias("length"))
    order = ["ts", "session_id", "item_in_session", "artist", "song"]
    timed = with_previous(plays, ["user_id"], order, ["ts", "session_id", "length"]).withColumn("gap", (F.col("ts") - F.col("prev_ts")) / 1000)
    parallel = (F.col("session_id") != F.col("prev_session_id")) & (F.col("gap") < F.col("prev_length"))

    def largest(counted: DataFrame, name: str) -> DataFrame:
        return counted.groupBy("user_id").agg(F.max("n").alias(name))

    hour = F.hour(epoch_ms_to_timestamp("ts"))
    figures = [
        timed.groupBy("user_id").agg(F.count("*").alias("plays"), F.count_if(parallel).alias("parallel")).where(F.col("plays") >= LEAST_PLAYS),
        largest(timed.groupBy("user_id", utc_date("ts")).agg(F.count_distinct(hour).alias("n")), "busiest_day_hours"),
        largest(timed.groupBy("user_id", "artist", "song").agg(F.count("*").alias("n")), "top_track"),
        largest(timed.where("gap is not null").groupBy("user_id", F.round("gap")).agg(F.count("*").alias("n")), "even_gaps"),
    ]
    together = reduce(lambda a, b: a.join(b, "user_id"), figures).select(
        "user_id",
        "plays",
        "busiest_day_hours",
        (F.col("top_track") / F.col("plays")).alias("top_track_share"),
        (F.col("even_gaps") / (F.col("plays") - 1)).alias("even_gap_share"),
        (F.col("parallel") / F.col("plays")).alias("parallel_share"),
    )
    signals = reduce(lambda a, b: a + b, [(F.col(name) >= value).cast("int") for name, value in SIGNALS.items()])
    return together.withColumn("signals", signals).withColumn("automated", F.col("signals") >= SIGNALS_NEEDED)
