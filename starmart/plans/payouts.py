"""Shares of subscription fees that follow what each paying listener played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.conversions import nonempty
from starmart.functions.timeparts import utc_date
from starmart.plans.reports import dedup_events

ARTIST_PAYOUT_SHARES_SQL = """
WITH p AS (
  SELECT row_number() OVER () AS play, user_id, artist, song, CAST(date_trunc('month', make_timestamp(1000 * ts)) AS DATE) AS month
  FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM listen_events)
  WHERE page = 'NextSong' AND level = 'paid' AND user_id <> ''),
m AS (SELECT p.*, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, user_id) AS part FROM p),
c AS (SELECT DISTINCT artist_name, title, artist_id FROM song_records),
j AS (SELECT m.*, artist_id, count(*) OVER (PARTITION BY play) AS ways FROM m LEFT JOIN c ON artist = artist_name AND song = title)
SELECT month, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, sum(part / ways) AS units FROM j GROUP BY ALL
"""


def artist_payout_shares(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Units of each month's fees by artist; every paying listener has one unit a month.

    A unit is divided equally among the listener's plays, and a play's part among all
    artists of its catalogue entries.  Plays without an entry count for a NULL artist.
    Plays are counted per listener and track before any join, so a hit track joins
    once for each of its listeners.
    """
    paid = dedup_events(events).where((F.col("page") == "NextSong") & (F.col("level") == "paid") & nonempty())
    month = F.trunc(utc_date(F.col("ts")), "month").alias("month")
    tracks = paid.groupBy(month, "user_id", "artist", "song").agg(F.count("*").alias("n"))
    totals = tracks.groupBy("month", "user_id").agg(F.sum("n").alias("total"))
    owners = (
        catalogue.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
        .agg(F.collect_set("artist_id").alias("ids"))
        .where(F.size("ids") > 0)
    )
    parts = tracks.join(totals, ["month", "user_id"]).join(owners, ["artist", "song"], "left")
    shared = parts.select(
        "month", "user_id", "n", (F.col("n") / F.col("total") / F.coalesce(F.size("ids"), F.lit(1))).alias("units"), F.explode_outer("ids").alias("artist_id")
    )
    by_listener = shared.groupBy("month", "artist_id", "user_id").agg(F.sum("n").alias("n"), F.sum("units").alias("units"))
    return by_listener.groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count("*").alias("listeners"), F.sum("units").alias("units")
    )
