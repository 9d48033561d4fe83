"""Listener state over time: the current-users table and level history.

Both order a listener's events by (ts, received_at).  The current row of a
listener is a ``max_by`` aggregate, so any batch split merges to the same
result; the level history uses the skew-safe previous-row operator, so one
very active listener does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import nonempty
from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.operators.sequence import with_previous

CURRENT_USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "last_seen"]

MERGE_USERS_CURRENT_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, a.first_name, a.last_name, a.gender, a.level, last_seen
FROM (SELECT user_id,
             arg_max({'first_name': first_name, 'last_name': last_name, 'gender': gender, 'level': level},
                     (ts, received_at, COALESCE(first_name, ''), COALESCE(last_name, ''), COALESCE(gender, ''),
                      COALESCE(level, ''))) AS a,
             make_timestamp(MAX(ts) * 1000) AS last_seen
      FROM listen_events WHERE user_id <> '' GROUP BY user_id)
"""


def latest_user_rows(events: DataFrame) -> DataFrame:
    """One row per listener: attributes of their latest event, plus its ordering key."""
    # Ties on (ts, received_at) are broken by the attributes themselves, so
    # the choice is the same however the events are split into batches.
    tie = [F.coalesce(F.col(c), F.lit("")) for c in ("first_name", "last_name", "gender", "level")]
    order = F.struct("ts", "received_at", *tie)
    attrs = F.struct("first_name", "last_name", "gender", "level")
    return (
        events.where(nonempty("user_id"))
        .groupBy(F.col("user_id").try_cast("int").alias("user_id"))
        .agg(F.max_by(attrs, order).alias("a"), F.max(F.struct("ts", "received_at")).alias("seen"))
        .where(F.col("user_id").isNotNull())
        .select(
            "user_id",
            "a.first_name",
            "a.last_name",
            "a.gender",
            "a.level",
            epoch_ms_to_timestamp("seen.ts").alias("last_seen"),
            F.col("seen.ts").alias("last_ts"),
            F.col("seen.received_at").alias("last_received_at"),
        )
    )


def merge_users_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of events into the current-users table.

    A listener's row is replaced only by a later event (greater ts, then
    greater received_at); new listeners are inserted.  The table keeps
    ``last_ts`` and ``last_received_at`` so later merges can compare.
    """
    incoming = latest_user_rows(batch)
    if current is None:
        return incoming
    both = current.unionByName(incoming)
    tie = [F.coalesce(F.col(c), F.lit("")) for c in ("first_name", "last_name", "gender", "level")]
    order = F.struct("last_ts", "last_received_at", *tie)
    row = F.struct(*[c for c in both.columns if c != "user_id"])
    return both.groupBy("user_id").agg(F.max_by(row, order).alias("r")).select("user_id", "r.*")


def with_copies(events: DataFrame, apart: tuple[str, ...] = ("received_at",), by: tuple[str, ...] = ()) -> GroupedData:
    """Every event grouped with its copies, which are equal in all columns but those ``apart``.

    Few events have copies, so merging them where they are read would only gather
    whole files in memory.  Rows are dealt out by event first.  Fractional columns
    take no part in that, because equal ones can differ in their bits.  ``by`` names
    fewer columns to deal by, where the result is to lie that way.
    """
    event = [c for c in events.columns if c not in apart]
    whole = [c for c, kind in events.dtypes if c in event and kind not in ("float", "double")]
    return events.repartition(*(by or whole)).groupBy(*event)


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event with its earliest ``received_at``; copies are equal in all other columns."""
    return with_copies(events).agg(F.min("received_at").alias("received_at"))


USERS_LEVEL_HISTORY_SQL = """
WITH e AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, level, ts, received_at,
         LAG(level) OVER (PARTITION BY user_id ORDER BY ts, received_at) AS prev
  FROM (SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM listen_events WHERE user_id <> '' GROUP BY ALL)),
s AS (SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from FROM e WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, valid_from,
       LEAD(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       LEAD(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM s
"""


def users_level_history(events: DataFrame) -> DataFrame:
    """One row per maximal stretch of a listener's events at one level.

    Repeated deliveries are dropped first: one that arrives late could
    otherwise come behind another event of its millisecond.  The stretch starts are few per listener; linking each to the next is a
    small window.
    """
    ev = first_arrivals(events.where(nonempty("user_id"))).select(
        F.col("user_id").try_cast("int").alias("user_id"), "level", "ts", "received_at"
    ).where(F.col("user_id").isNotNull())
    prev = with_previous(ev, ["user_id"], ["ts", "received_at"], ["level"])
    starts = prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))).select(
        "user_id", "level", "ts", "received_at", epoch_ms_to_timestamp("ts").alias("valid_from")
    )
    w = Window.partitionBy("user_id").orderBy("ts", "received_at")
    nxt = F.lead("valid_from").over(w)
    return starts.select(
        "user_id", "level", "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current")
    )
