"""Analytical questions over the star schema.

The dimensions are bags of versions, not one row per key, and the queries
keep the semantics that follow from that:

* a listener stored at two levels has two ``users`` rows, so each of their
  plays is counted once per row (twice), and credited to both levels;
* ``sessions`` counts fact rows with a session, not distinct sessions, and
  songs that share a title merge into one group.

Plans aggregate the fact *before* joining dimensions.  A count over
``fact JOIN dim`` grouped by dimension attributes equals the sum, over the
dimension rows, of the fact count per join key, so the large side is reduced
map-side (partial aggregation also absorbs hot keys) and only the small
per-key counts meet the dimensions.

The hour of a play is taken from its ``start_time``.  The time dimension is
a pure function of ``start_time`` and holds every event millisecond by
construction, so joining it would only repeat that computation at the cost
of shuffling the fact; ``star_integrity_report`` checks that no fact time is
missing from it.

Dimensions meet already aggregated fact counts.  Adaptive execution turns
those joins into broadcasts at run time when the shuffled dimension is
small, a size it has measured; nothing is broadcast by force, so the time
dimension, which grows with the events, is never replicated.  Stored
dimension tables can be replicated up front with
``operators.skew.replicate_if_small``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _hour():
    return F.hour("start_time").alias("hour")


def loyal_users(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Listeners ranked by plays, counted through every user version (no limit)."""
    per_user = (
        songplays.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("user_id").alias("n"))
    )
    return (
        per_user.join(users.select("user_id", "first_name", "last_name"), "user_id")
        .groupBy("user_id", "first_name", "last_name")
        .agg(F.sum("n").cast("long").alias("plays"))
        .orderBy(F.desc("plays"), "user_id", "first_name", "last_name")
    )


def top_listening_slots(songplays: DataFrame, users: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (user level, hour, title) by plays with a session.

    Level comes from the user dimension, so a two-level listener's play
    counts once per level.  Ties are broken by level, hour and title,
    ascending with NULLs last.
    """
    base = (
        songplays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("user_id", _hour(), "song_id")
        .agg(F.count("session_id").alias("n"))
    )
    joined = base.join(users.select("user_id", "level"), "user_id").join(
        songs.select("song_id", "title"), "song_id"
    )
    return (
        joined.groupBy("level", "hour", "title")
        .agg(F.sum("n").cast("long").alias("sessions"))
        .orderBy(
            F.desc("sessions"),
            F.asc_nulls_last("level"),
            F.asc_nulls_last("hour"),
            F.asc_nulls_last("title"),
        )
        .limit(k)
    )


def _hour_song_counts(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy(_hour(), "song_id").agg(F.count("session_id").alias("n"))


def _with_titles(counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Attach to each (hour, song_id) count the song's titles with their row multiplicity.

    A left join keeps every fact count exactly once for the total and hour
    parts, and lets all parts read one identical aggregate of the fact (an
    inner join would make Catalyst push a not-null filter into a second copy
    of it).  A song_id's titles are few: one per distinct version.
    """
    titles = (
        songs.groupBy("song_id", "title")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("song_id")
        .agg(F.collect_list(F.struct("title", "c")).alias("titles"))
    )
    return counts.join(titles, "song_id", "left")


def _per_title(enriched: DataFrame) -> DataFrame:
    """(hour, title, n) for counts whose song has song rows, n times the title's rows."""
    return enriched.select("hour", "n", F.explode("titles").alias("t")).select(
        "hour", F.col("t.title").alias("title"), (F.col("n") * F.col("t.c")).alias("n")
    )


def hour_title_cube(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Grand total, per title, per hour and per (hour, title), as a union of four parts.

    Each part counts as if it joined only the dimensions it needs, so a
    song_id with two song rows counts twice in the title parts and title
    subtotals may exceed the total.  The total part always yields one row,
    0 on empty input.  All four parts read one aggregate of the fact by
    (hour, song_id), whose shuffle Spark plans once and reuses.
    """
    enriched = _with_titles(_hour_song_counts(songplays), songs)
    titled = _per_title(enriched)
    total = enriched.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("sessions")).select(
        F.lit(None).cast("int").alias("hour"), F.lit(None).cast("string").alias("title"), "sessions"
    )
    by_title = titled.groupBy("title").agg(F.sum("n").cast("long").alias("sessions")).select(
        F.lit(None).cast("int").alias("hour"), "title", "sessions"
    )
    by_hour = enriched.groupBy("hour").agg(F.sum("n").cast("long").alias("sessions")).select(
        "hour", F.lit(None).cast("string").alias("title"), "sessions"
    )
    by_pair = titled.groupBy("hour", "title").agg(F.sum("n").cast("long").alias("sessions")).select(
        "hour", "title", "sessions"
    )
    return reduce(DataFrame.unionAll, [total, by_title, by_hour, by_pair])


def hour_title_cube_single_pass(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """All four grouping sets of (hour, title) over one join of the fact and songs.

    Every set counts the same joined rows, so the total equals the sum over
    titles; with no joined rows the result is empty.
    """
    titled = _per_title(_with_titles(_hour_song_counts(songplays), songs))
    return (
        titled.cube("hour", "title")
        .agg(F.sum("n").cast("long").alias("sessions"))
        .select(F.col("hour").cast("int").alias("hour"), "title", "sessions")
    )
