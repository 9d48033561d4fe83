"""Listening reports over the raw event table.

A *play* is an event with page ``NextSong``, counted as delivered (repeated
deliveries count).  Days, weeks and months are UTC calendar units of the
event time.  Every report is one or two aggregations; distinct counts are
exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import nonempty
from starmart.functions.timeparts import epoch_ms_to_timestamp, month_start, utc_date, week_start, weekday_sunday0
from starmart.operators.history import first_arrivals

def is_play():
    """True for a song play (page NextSong)."""
    return F.col("page") == "NextSong"


def _listener():
    """The listener id when logged in, else NULL (for distinct counts)."""
    return F.when(nonempty("user_id"), F.col("user_id"))


PLAYS_PER_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays,
       COUNT(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners,
       COUNT(*) AS events
FROM listen_events GROUP BY 1
"""


def plays_per_day(events: DataFrame) -> DataFrame:
    """Daily plays, paid plays, distinct listeners (all events) and events."""
    return events.groupBy(utc_date("ts").alias("day")).agg(
        F.count_if(is_play()).alias("plays"),
        F.count_if(is_play() & (F.col("level") == "paid")).alias("paid_plays"),
        F.count_distinct(_listener()).alias("listeners"),
        F.count(F.lit(1)).alias("events"),
    )


PLAYS_BY_WEEKDAY_HOUR_SQL = """
WITH grid AS (SELECT CAST(i // 24 AS INTEGER) AS weekday, CAST(i % 24 AS INTEGER) AS hour FROM range(168) t(i)),
p AS (
  SELECT CAST(dayofweek(st) AS INTEGER) AS weekday, CAST(hour(st) AS INTEGER) AS hour, COUNT(*) AS plays,
         COUNT(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners
  FROM (SELECT make_timestamp(ts * 1000) AS st, user_id FROM listen_events WHERE page = 'NextSong') GROUP BY 1, 2)
SELECT g.weekday, g.hour, COALESCE(p.plays, 0) AS plays, COALESCE(p.listeners, 0) AS listeners
FROM grid g LEFT JOIN p ON g.weekday = p.weekday AND g.hour = p.hour
"""


def plays_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Plays and listeners for each of the 168 (weekday, hour) cells, zeros included."""
    st = epoch_ms_to_timestamp("ts")
    counts = (
        events.where(is_play())
        .groupBy(weekday_sunday0(st).alias("weekday"), F.hour(st).alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"))
    )
    spark = events.sparkSession
    grid = spark.range(168).select(
        (F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return grid.join(F.broadcast(counts), ["weekday", "hour"], "left").select(
        "weekday",
        "hour",
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"),
    )


TOP_TRACKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist ASC NULLS LAST, song ASC NULLS LAST) AS INTEGER) AS rank,
       artist, song, plays, listeners
FROM (SELECT artist, song, COUNT(*) AS plays, COUNT(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners
      FROM listen_events WHERE page = 'NextSong' GROUP BY artist, song)
QUALIFY rank <= 20
"""


def ranked_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k (a top-k, then k rows numbered)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_tracks(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played (artist, song) as reported by the app, with listeners."""
    per_track = (
        events.where(is_play())
        .groupBy("artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"))
    )
    order = [F.desc("plays"), F.asc_nulls_last("artist"), F.asc_nulls_last("song")]
    return ranked_top(per_track, k, order).select("rank", "artist", "song", "plays", "listeners")


PAGE_COUNTS_DAILY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, page, level, COUNT(*) AS events,
       COUNT(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users,
       COUNT(*) FILTER (WHERE status >= 404) AS errors
FROM listen_events GROUP BY 1, 2, 3
"""


def page_counts_daily(events: DataFrame) -> DataFrame:
    """Events, distinct listeners and errors (status 404 or above) per day, page and level."""
    return events.groupBy(utc_date("ts").alias("day"), "page", "level").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_listener()).alias("users"),
        F.count_if(F.col("status") >= 404).alias("errors"),
    )


LISTENING_TIME_BY_LEVEL_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, level, COUNT(*) AS plays,
       COUNT(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners,
       CAST(SUM(length) AS DOUBLE) / 3600 AS hours
FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2
"""


def listening_time_by_level(events: DataFrame) -> DataFrame:
    """Monthly plays, listeners and listening hours per subscription level."""
    return (
        events.where(is_play())
        .groupBy(month_start(epoch_ms_to_timestamp("ts")).alias("month"), "level")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(_listener()).alias("listeners"),
            (F.sum("length").cast("double") / 3600).alias("hours"),
        )
    )


SESSION_SUMMARY_SQL = """
SELECT session_id,
       CASE WHEN MIN(CASE WHEN user_id <> '' THEN user_id END) = MAX(CASE WHEN user_id <> '' THEN user_id END)
            THEN MIN(CASE WHEN user_id <> '' THEN user_id END) END AS user_id,
       make_timestamp(MIN(ts) * 1000) AS start_time, make_timestamp(MAX(ts) * 1000) AS end_time,
       (MAX(ts) - MIN(ts)) // 1000 AS duration_s, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       CAST(COUNT(DISTINCT page) AS INTEGER) AS distinct_pages,
       BOOL_OR(level = 'paid') AS paid
FROM listen_events GROUP BY session_id
"""


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session_id: owner (if exactly one listener), span, events, plays, pages.

    "Exactly one listener" is ``min = max`` over the logged-in ids, which
    needs no distinct aggregation.
    """
    lid = _listener()
    agg = events.groupBy("session_id").agg(
        F.min(lid).alias("lo"),
        F.max(lid).alias("hi"),
        F.min("ts").alias("t0"),
        F.max("ts").alias("t1"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct("page").cast("int").alias("distinct_pages"),
        F.bool_or(F.col("level") == "paid").alias("paid"),
    )
    return agg.select(
        "session_id",
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("user_id"),
        epoch_ms_to_timestamp("t0").alias("start_time"),
        epoch_ms_to_timestamp("t1").alias("end_time"),
        F.floor((F.col("t1") - F.col("t0")) / 1000).cast("long").alias("duration_s"),
        "events",
        "plays",
        "distinct_pages",
        "paid",
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, COUNT(DISTINCT session_id) AS sessions, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       COUNT(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       COUNT(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       make_timestamp(MIN(ts) * 1000) AS first_seen, make_timestamp(MAX(ts) * 1000) AS last_seen,
       CAST(COUNT(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS INTEGER) AS active_days,
       CAST(SUM(length) FILTER (WHERE page = 'NextSong') AS DOUBLE) AS listen_seconds
FROM listen_events WHERE user_id <> '' GROUP BY user_id
"""


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per-listener profile: sessions, events, plays, thumbs, adverts, span, days, seconds."""
    page = F.col("page")
    agg = events.where(nonempty("user_id")).groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_if(page == "Thumbs Up").alias("thumbs_up"),
        F.count_if(page == "Thumbs Down").alias("thumbs_down"),
        F.count_if(page == "Roll Advert").alias("adverts"),
        F.min("ts").alias("t0"),
        F.max("ts").alias("t1"),
        F.count_distinct(utc_date("ts")).cast("int").alias("active_days"),
        F.sum(F.when(is_play(), F.col("length"))).cast("double").alias("listen_seconds"),
    )
    return agg.select(
        "user_id", "sessions", "events", "plays", "thumbs_up", "thumbs_down", "adverts",
        epoch_ms_to_timestamp("t0").alias("first_seen"),
        epoch_ms_to_timestamp("t1").alias("last_seen"),
        "active_days", "listen_seconds",
    )


RETENTION_COHORTS_SQL = """
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(make_timestamp(ts * 1000) AS DATE)) AS DATE) AS week
  FROM listen_events WHERE user_id <> ''),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM uw GROUP BY user_id),
sz AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) // 7 AS INTEGER) AS week_offset, sz.cohort_size,
       COUNT(*) AS active
FROM uw JOIN c USING (user_id) JOIN sz USING (cohort_week)
GROUP BY c.cohort_week, week_offset, sz.cohort_size
"""


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Listeners active in each week after their first active (Monday-start) week.

    The events are reduced to distinct (listener, week) pairs first; all
    later steps work on that small table.
    """
    uw = (
        events.where(nonempty("user_id"))
        .select("user_id", week_start(utc_date("ts")).alias("week"))
        .distinct()
    )
    cohort = uw.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        uw.join(cohort, "user_id")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort_week")
        .select("cohort_week", "week_offset", "cohort_size", "active")
    )


DEDUP_EVENTS_SQL = """
SELECT ts, user_id, session_id, item_in_session, page, auth, method, status, level, first_name, last_name,
       gender, location, registration, user_agent, artist, song, length, MIN(received_at) AS received_at
FROM listen_events
GROUP BY ALL
"""

EVENT_KEY = [
    "ts", "user_id", "session_id", "item_in_session", "page", "auth", "method", "status", "level",
    "first_name", "last_name", "gender", "location", "registration", "user_agent", "artist", "song", "length",
]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event (all columns but received_at equal, NULLs equal), first arrival kept."""
    return first_arrivals(events.select(*EVENT_KEY, "received_at"))


USERS_WITH_LEVEL_CHANGES_SQL = """
WITH e AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, level, ts, received_at,
         LAG(level) OVER (PARTITION BY user_id ORDER BY ts, received_at) AS prev
  FROM listen_events WHERE user_id <> '')
SELECT user_id, CAST(COUNT(DISTINCT level) AS INTEGER) AS n_levels,
       arg_min(level, (ts, received_at)) AS first_level, arg_max(level, (ts, received_at)) AS last_level,
       CAST(COUNT(*) FILTER (WHERE prev IS NOT NULL AND prev <> level) AS INTEGER) AS changes
FROM e GROUP BY user_id HAVING COUNT(DISTINCT level) >= 2
"""


def users_with_level_changes(events: DataFrame) -> DataFrame:
    """Listeners seen at two or more levels: first and last level and number of changes.

    Changes are counted between consecutive events in (ts, received_at)
    order; ``operators.sequence.with_previous`` supplies the previous level
    without gathering a listener's events in one task.
    """
    from starmart.operators.sequence import with_previous

    ev = events.where(nonempty("user_id")).select(
        F.col("user_id").try_cast("int").alias("user_id"), "level", "ts", "received_at"
    )
    prev = with_previous(ev, ["user_id"], ["ts", "received_at"], ["level"])
    order = F.struct("ts", "received_at")
    return (
        prev.groupBy("user_id")
        .agg(
            F.count_distinct("level").cast("int").alias("n_levels"),
            F.min_by("level", order).alias("first_level"),
            F.max_by("level", order).alias("last_level"),
            F.count_if(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
            .cast("int")
            .alias("changes"),
        )
        .where(F.col("n_levels") >= 2)
    )


SESSION_FUNNEL_SQL = """
SELECT day, level, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE home) AS with_home,
       COUNT(*) FILTER (WHERE play) AS with_play, COUNT(*) FILTER (WHERE upgrade_page) AS with_upgrade_page,
       COUNT(*) FILTER (WHERE upgraded) AS with_upgrade
FROM (SELECT session_id, CAST(make_timestamp(MIN(ts) * 1000) AS DATE) AS day,
             CASE WHEN BOOL_OR(level = 'paid') THEN 'paid' ELSE 'free' END AS level,
             BOOL_OR(page = 'Home') AS home, BOOL_OR(page = 'NextSong') AS play,
             BOOL_OR(page = 'Upgrade') AS upgrade_page, BOOL_OR(page = 'Submit Upgrade') AS upgraded
      FROM listen_events GROUP BY session_id)
GROUP BY day, level
"""


def session_funnel(events: DataFrame) -> DataFrame:
    """How far sessions get: home page, a play, the upgrade page, a submitted upgrade.

    One row per (day of the session's first event, session level), where a
    session is paid if any of its events is.  Sessions are reduced to one
    row of flags first, then counted.
    """
    page = F.col("page")
    per_session = events.groupBy("session_id").agg(
        utc_date(F.min("ts")).alias("day"),
        F.when(F.bool_or(F.col("level") == "paid"), "paid").otherwise("free").alias("level"),
        F.bool_or(page == "Home").alias("home"),
        F.bool_or(is_play()).alias("play"),
        F.bool_or(page == "Upgrade").alias("upgrade_page"),
        F.bool_or(page == "Submit Upgrade").alias("upgraded"),
    )
    return per_session.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("home").alias("with_home"),
        F.count_if("play").alias("with_play"),
        F.count_if("upgrade_page").alias("with_upgrade_page"),
        F.count_if("upgraded").alias("with_upgrade"),
    )


AD_LOAD_BY_LEVEL_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, level,
       COUNT(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       CAST(SUM(length) FILTER (WHERE page = 'NextSong') AS DOUBLE) / 3600 AS listen_hours,
       COUNT(*) FILTER (WHERE page = 'Roll Advert')
         / NULLIF(CAST(SUM(length) FILTER (WHERE page = 'NextSong') AS DOUBLE) / 3600, 0) AS adverts_per_hour
FROM listen_events GROUP BY 1, 2
"""


def ad_load_by_level(events: DataFrame) -> DataFrame:
    """Adverts per hour of listening, by UTC month and subscription level."""
    hours = F.sum(F.when(is_play(), F.col("length"))).cast("double") / 3600
    agg = events.groupBy(month_start(epoch_ms_to_timestamp("ts")).alias("month"), "level").agg(
        F.count_if(F.col("page") == "Roll Advert").alias("adverts"), hours.alias("listen_hours")
    )
    return agg.withColumn(
        "adverts_per_hour",
        F.when(F.col("listen_hours") != 0, F.col("adverts") / F.col("listen_hours")),
    )
