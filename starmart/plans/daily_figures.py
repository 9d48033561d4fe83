"""Published daily figures that late events revise but never change in place.

A run takes place at 00:00 UTC of every date.  It publishes the plays and listeners of
each past day that is new or differs from what was last published.  The stored table
only grows; a day's latest revision is its current figure.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import nonempty
from starmart.functions.timeparts import utc_date
from starmart.plans.reports import dedup_events, is_play

SCHEMA = "day date, revision int, published_on date, plays bigint, listeners bigint"

PUBLISHED_FIGURES_SQL = """
WITH p AS (
  SELECT CAST(make_timestamp(1000 * ts) AS DATE) AS day, user_id, arrived
  FROM (SELECT * EXCLUDE (received_at), min(received_at) AS arrived FROM listen_events WHERE page = 'NextSong' GROUP BY ALL)),
runs AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS run
  FROM (SELECT min(day) AS lo, greatest(max(day), max(CAST(arrived AS DATE))) + 1 AS hi FROM p)),
known AS (
  SELECT day, run, count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
  FROM p JOIN runs ON day < run AND arrived < CAST(run AS TIMESTAMPTZ) GROUP BY ALL),
compared AS (
  SELECT *, lag(plays) OVER w AS old_plays, lag(listeners) OVER w AS old_listeners FROM known WINDOW w AS (PARTITION BY day ORDER BY run))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY run) - 1 AS INTEGER) AS revision, run AS published_on, plays, listeners
FROM compared WHERE plays IS DISTINCT FROM old_plays OR listeners IS DISTINCT FROM old_listeners
"""


def _known_since(received_at: str = "received_at"):
    """Date of the first run that publishes a play: the day is over and the play has arrived."""
    return F.date_add(utc_date(F.greatest("ts", F.unix_millis(received_at))), 1)


def revisions(events: DataFrame) -> DataFrame:
    """Every publication that the runs over ``events`` make.

    A play that arrives changes its day's count, so a day is published in exactly the runs
    that learn of new plays.  Sums of new plays and new listeners give the figures of all
    runs at once, without counting a day again for each run.
    """
    plays = dedup_events(events.where(is_play()))
    parts = plays.groupBy(utc_date("ts").alias("day"), _known_since().alias("published_on"), "user_id").agg(F.count("*").alias("n"))
    first = F.row_number().over(Window.partitionBy("day", "user_id").orderBy("published_on")) == 1
    news = parts.withColumn("new", first & nonempty()).groupBy("day", "published_on").agg(F.sum("n").alias("n"), F.count_if("new").alias("new"))
    runs = Window.partitionBy("day").orderBy("published_on")
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return news.select(
        "day",
        (F.row_number().over(runs) - 1).alias("revision"),
        "published_on",
        F.sum("n").over(so_far).alias("plays"),
        F.sum("new").over(so_far).alias("listeners"),
    )


def published(spark: SparkSession, root: str) -> DataFrame:
    """All publications stored below ``root``; a folder that was not finished does not count."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished)
    folders = [str(f.getPath().getParent()) for f in found or []]
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def publish(events: DataFrame, root: str, until: datetime.date | None = None) -> DataFrame:
    """Make all runs that are due, up to that of ``until``, and return the whole stored table.

    Goes on after the last run that published anything.  Only days with arrivals since then
    are counted again.  Each call adds one folder, which readers see once it is complete, so
    a stopped call can be repeated.  One call at a time may write to a table.
    """
    spark = events.sparkSession
    last = published(spark, root).agg(F.max("published_on")).first()[0]
    if last is not None:
        recent = events.where(is_play() & (_known_since() > F.lit(last)))
        days = recent.select(utc_date("ts").alias("__day")).distinct()  # at most one row per calendar date
        events = events.join(F.broadcast(days), utc_date(events["ts"]) == F.col("__day"), "left_semi")
    due = revisions(events)
    if last is not None:
        due = due.where(F.col("published_on") > F.lit(last))
    if until is not None:
        due = due.where(F.col("published_on") <= F.lit(until))
    due.write.parquet(f"{root}/{uuid.uuid4().hex}")
    return published(spark, root)
