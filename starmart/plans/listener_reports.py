"""Capacity, funnel and retention reports over listening histories.

None of them gathers a day, a session or a listener in one task: running sums are carried
over short slots of time, funnels and lifetimes are aggregated before they are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import nonempty, to_numeric
from starmart.functions.timeparts import epoch_ms_to_timestamp, utc_date
from starmart.plans.reports import dedup_events

DAY_MS = 86_400_000
SLOT_MS = 3_600_000
FUNNEL = {"home": "Home", "plays": "NextSong", "upgrade_page": "Upgrade", "upgrades": "Submit Upgrade"}

PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (
  SELECT ts AS s, ts + 1000 * CAST(round(CAST(length AS DECIMAL(38, 10))) AS BIGINT) AS e
  FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM listen_events)
  WHERE page = 'NextSong' AND round(CAST(length AS DECIMAL(38, 10))) > 0),
days AS (SELECT DISTINCT unnest(generate_series(s - s % 86400000, e - 1, 86400000)) AS d FROM p),
moments AS (SELECT d AS m FROM days UNION SELECT s FROM p),
held AS (SELECT m, (SELECT count(*) FROM p WHERE s <= m AND e > m) AS n FROM moments)
SELECT CAST(make_timestamp(1000 * (m - m % 86400000)) AS DATE) AS day, max(n) AS peak, make_timestamp(1000 * arg_min(m, (-n, m))) AS peak_at
FROM held GROUP BY 1
"""


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Most tracks in progress at one moment of each UTC date, and the first such moment.

    A play lasts from its event, included, for its length in whole seconds.  Starts and
    ends are summed per millisecond, then per slot of an hour.  The slots' running total
    carries the plays in progress into each slot, where it goes on.
    """
    plays = dedup_events(events).where(F.col("page") == "NextSong").select("ts", to_numeric("length").cast("long").alias("s")).where("s > 0")
    steps = F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("n")), F.struct((F.col("ts") + 1000 * F.col("s")).alias("at"), F.lit(-1).alias("n")))
    changes = plays.select(F.inline(steps)).groupBy("at").agg(F.sum("n").alias("n"))
    span = changes.agg(F.min("at").alias("lo"), F.max("at").alias("hi"))
    midnights = span.where("lo is not null").select(
        F.explode(F.expr(f"sequence(lo - pmod(lo, {DAY_MS}), hi, bigint({DAY_MS}))")).alias("at"), F.lit(0).cast("long").alias("n")
    )
    slot = F.floor(F.col("at") / SLOT_MS).alias("slot")
    changes = changes.unionByName(midnights).groupBy("at").agg(F.sum("n").alias("n")).withColumn("slot", slot)
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour of the period
    carried = changes.groupBy("slot").agg(F.sum("n").alias("n")).select("slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("slot").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.withColumn("n", F.sum("n").over(within)).join(carried, "slot").withColumn("n", F.col("n") + F.col("carried"))
    return (
        held.groupBy(utc_date("at").alias("day")).agg(F.max(F.struct("n", (-F.col("at")).alias("minus_at"))).alias("top"))
        .where(F.col("top.n") > 0)
        .select("day", F.col("top.n").alias("peak"), epoch_ms_to_timestamp(-F.col("top.minus_at")).alias("peak_at"))
    )


SESSION_FUNNEL_ORDERED_SQL = """
WITH e AS (
  SELECT 'app' AS src, session_id, item_in_session AS i, ts, page, level FROM listen_events
  UNION ALL SELECT 'web', session_id, item_in_session, ts, page, level FROM web_events),
a AS (SELECT src, session_id, min((i, ts, level)) AS h FROM e WHERE page = 'Home' GROUP BY ALL),
b AS (SELECT a.*, (SELECT min(i) FROM e WHERE e.src = a.src AND e.session_id = a.session_id AND page = 'NextSong' AND i > a.h[1]) AS i2 FROM a),
c AS (SELECT b.*, (SELECT min(i) FROM e WHERE e.src = b.src AND e.session_id = b.session_id AND page = 'Upgrade' AND i > b.i2) AS i3 FROM b),
d AS (SELECT c.*, (SELECT min(i) FROM e WHERE e.src = c.src AND e.session_id = c.session_id AND page = 'Submit Upgrade' AND i > c.i3) AS i4 FROM c)
SELECT CAST(make_timestamp(1000 * h[2]) AS DATE) AS day, h[3] AS level, count(*), count(i2), count(i3), count(i4) FROM d GROUP BY ALL
"""


def session_funnel_ordered(*event_tables: DataFrame) -> DataFrame:
    """Sessions per day and level that reach each stage of the upgrade funnel after the one before.

    A stage is reached at the first event of its page behind the event that reached the
    stage before.  Day and level are those of the first stage.  Tables share no session.
    """
    columns = ["session_id", "item_in_session", "ts", "page", "level"]
    tables = [t.select(F.lit(i).alias("source"), *[F.col(c) for c in columns]) for i, t in enumerate(event_tables)]
    events = reduce(DataFrame.unionByName, tables).where(F.col("page").isin(*FUNNEL.values()))
    session = ["source", "session_id"]
    first, *later = FUNNEL
    start = F.min(F.struct("item_in_session", "ts", "level"))
    reached = events.where(F.col("page") == FUNNEL[first]).groupBy(*session).agg(start.alias("start"))
    stages = reached = reached.select(*session, "start", F.col("start.item_in_session").alias(first))
    for stage, before in zip(later, FUNNEL):
        after = events.where(F.col("page") == FUNNEL[stage]).join(reached.select(*session, before), session)
        after = after.where(F.col("item_in_session") > F.col(before))
        reached = after.groupBy(*session).agg(F.min("item_in_session").alias(stage))
        stages = stages.join(reached, session, "left")
    return stages.groupBy(utc_date("start.ts").alias("day"), F.col("start.level").alias("level")).agg(
        *[F.count(stage).alias(stage) for stage in FUNNEL]
    )


LISTENER_SURVIVAL_CURVE_SQL = """
WITH l AS (
  SELECT user_id, min(ts) AS s, arg_min(level, (ts, level)) AS level, min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS e
  FROM listen_events WHERE user_id <> '' GROUP BY user_id),
d AS (SELECT level, (coalesce(e, (SELECT max(ts) FROM listen_events)) - s) // 86400000 AS days, e IS NOT NULL AS gone FROM l),
r AS (
  SELECT level, days, count(*) FILTER (WHERE gone) AS cancelled,
         (SELECT count(*) FROM d AS o WHERE o.level = d.level AND o.days >= d.days) AS at_risk
  FROM d GROUP BY level, days)
SELECT level, CAST(days AS INTEGER), at_risk, cancelled,
       (SELECT product(1 - o.cancelled / o.at_risk) FROM r AS o WHERE o.level = r.level AND o.days <= r.days) AS survival
FROM r WHERE cancelled > 0
"""


def listener_survival_curve(events: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long listeners stay subscribed, by their first level.

    Listeners who have not cancelled count as at risk until the end of the data.
    """
    cancelled_at = F.min(F.when(F.col("page") == "Cancellation Confirmation", F.col("ts")))
    lives = events.where(nonempty("user_id")).groupBy("user_id").agg(
        F.min(F.struct("ts", "level")).alias("start"), cancelled_at.alias("cancelled_at")
    )
    last = events.agg(F.max("ts").alias("last"))
    days = F.floor((F.coalesce("cancelled_at", "last") - F.col("start.ts")) / DAY_MS).cast("int")
    ends = (
        lives.join(F.broadcast(last)).groupBy(F.col("start.level").alias("level"), days.alias("days"))
        .agg(F.count("*").alias("ended"), F.count("cancelled_at").alias("cancelled"))
    )
    by_days = Window.partitionBy("level").orderBy("days")  # one row per level and length of stay
    later = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rated = ends.withColumn("at_risk", F.sum("ended").over(later))
    stay = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(so_far)
    return rated.withColumn("survival", stay).where("cancelled > 0").select("level", "days", "at_risk", "cancelled", "survival")
