"""The star questions asked of stored tables, through every dimension.

Dimensions may hold a row several times, as after loads without a reset; each repeat
counts.  Facts are counted before every join, and dimensions join as distinct rows with
their number, so repeats and popular songs never multiply the rows that move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import replicate_if_small
from starmart.plans.warehouse import Warehouse

ANSWER = {
    "question": "string", "user_id": "int", "first_name": "string", "last_name": "string",
    "level": "string", "hour": "int", "title": "string", "plays": "bigint",
}


def _counted(table: DataFrame, key: str, *columns: str) -> DataFrame:
    return table.where(F.col(key).isNotNull()).groupBy(key, *columns).agg(F.count("*").alias("repeats"))


def _through(facts: DataFrame, dimension: DataFrame, key: str, *group: str) -> DataFrame:
    """Join counted facts with a counted dimension and count again by ``group``."""
    return facts.join(dimension, key).groupBy(*group).agg(F.sum(F.col("plays") * F.col("repeats")).alias("plays"))


def _answer(question: str, counts: DataFrame) -> DataFrame:
    given = {"question": F.lit(question)} | {c: F.col(c) for c in counts.columns}
    return counts.select(*[given.get(c, F.lit(None)).cast(t).alias(c) for c, t in ANSWER.items()])


def stored_star_answers(wh: Warehouse, k: int = 10) -> DataFrame:
    """Loyal listeners, the ``k`` busiest slots, and plays by hour and title with their totals.

    One row per ``question`` (loyal, slots or cube) and group; columns that a row is not
    grouped by are NULL.
    """
    facts = wh.table("songplays")
    names = replicate_if_small(_counted(wh.table("users"), "user_id", "first_name", "last_name"))
    levels = replicate_if_small(_counted(wh.table("users"), "user_id", "level"))
    titles = replicate_if_small(_counted(wh.table("songs"), "song_id", "title"))
    hours = _counted(wh.table("time"), "start_time", "hour")

    by_user = facts.groupBy("user_id").agg(F.count("*").alias("plays"))
    loyal = _through(by_user, names, "user_id", "user_id", "first_name", "last_name")

    moments = facts.groupBy("start_time", "user_id", "song_id").agg(F.count("*").alias("plays"))
    timed = _through(moments, hours, "start_time", "user_id", "song_id", "hour")
    slots = _through(_through(timed, levels, "user_id", "level", "hour", "song_id"), titles, "song_id", "level", "hour", "title")
    slots = slots.orderBy(F.desc("plays"), *[F.asc_nulls_last(c) for c in ("level", "hour", "title")]).limit(k)

    by_song = timed.groupBy("song_id", "hour").agg(F.sum("plays").alias("plays"))
    cube = [
        facts.agg(F.count("*").alias("plays")),
        _through(facts.groupBy("song_id").agg(F.count("*").alias("plays")), titles, "song_id", "title"),
        by_song.groupBy("hour").agg(F.sum("plays").alias("plays")),
        _through(by_song, titles, "song_id", "hour", "title"),
    ]
    return reduce(DataFrame.unionByName, [_answer("loyal", loyal), _answer("slots", slots), *[_answer("cube", c) for c in cube]])
