"""Listener reports and linked catalogue entries: by hand on made-up rows, and against SQL on the small tables."""

import datetime
import random

import duckdb
import pytest

from starmart import jobs
from starmart.operators.components import linked_groups
from starmart.plans import catalogue_reports, listener_reports, warehouse
from starmart.plans.reports import EVENT_KEY
from starmart.plans.warehouse import Warehouse
from starmart.session import new_run_dir

from tests.helpers import bag, duck

DAY = 86_400_000


@pytest.mark.parametrize("job, sql", [
    (jobs.peak_concurrent_plays, listener_reports.PEAK_CONCURRENT_PLAYS_SQL),
    (jobs.listener_survival_curve, listener_reports.LISTENER_SURVIVAL_CURVE_SQL),
])
def test_reports_match_sql(spark, small_dir, job, sql):
    assert bag(job(spark, small_dir).collect()) == bag(duck(small_dir, sql))


def test_ordered_funnel_matches_sql(spark, small_dir):
    con = duckdb.connect()
    for t in ("listen_events", "web_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    want = con.execute(listener_reports.SESSION_FUNNEL_ORDERED_SQL).fetchall()
    assert bag(jobs.session_funnel_ordered(spark, small_dir).collect()) == bag(want)


def plays(spark, rows):
    """Made-up plays (ts, length) of one listener, each delivered twice."""
    columns = ["ts", "length", "page", "user_id", "received_at"]
    events = [(ts, length, "NextSong", "1", n) for ts, length in rows for n in (1, 2)]
    frame = spark.createDataFrame(events, "ts long, length double, page string, user_id string, received_at int")
    return frame.selectExpr("*", *[f"string(null) as {c}" for c in EVENT_KEY if c not in columns])


def test_peaks_carry_over_midnight(spark):
    rows = [(DAY - 10_000, 20.0), (DAY - 5_000, 100_000.4), (DAY + 10_000, 3.5), (DAY + 12_000, 1.0), (DAY + 20_000, 0.4), (DAY + 20_000, None)]
    got = listener_reports.peak_concurrent_plays(plays(spark, rows)).orderBy("day").collect()
    at = datetime.datetime
    assert [tuple(r) for r in got] == [
        (datetime.date(1970, 1, 1), 2, at(1970, 1, 1, 23, 59, 55)),
        (datetime.date(1970, 1, 2), 3, at(1970, 1, 2, 0, 0, 12)),
        (datetime.date(1970, 1, 3), 1, at(1970, 1, 3)),
    ]
    assert listener_reports.peak_concurrent_plays(plays(spark, [(5, 0.0)])).count() == 0


def test_funnel_stages_follow_each_other(spark):
    pages = {
        1: ["Upgrade", "Home", "About", "NextSong", "Home", "Upgrade", "Submit Upgrade"],
        2: ["NextSong", "Home", "Upgrade", "Submit Upgrade"],  # no play behind Home
        3: ["Home", "NextSong", "Submit Upgrade", "Upgrade"],
        4: ["NextSong", "Upgrade", "Submit Upgrade"],
    }
    rows = [(s, i, DAY * s if s < 3 else 0, p, "free" if i else "paid") for s, ps in pages.items() for i, p in enumerate(ps)]
    events = spark.createDataFrame(rows * 2, "session_id long, item_in_session int, ts long, page string, level string")
    got = listener_reports.session_funnel_ordered(events, events.where("session_id = 1")).collect()
    d = datetime.date
    assert bag(got) == bag([(d(1970, 1, 2), "free", 2, 2, 2, 2), (d(1970, 1, 3), "free", 1, 0, 0, 0), (d(1970, 1, 1), "paid", 1, 1, 1, 0)])


def test_survival_counts_unfinished_histories(spark):
    lives = [("a", 0, 2), ("b", 0, 2), ("c", 0, None), ("d", 7, None), ("e", 1, 9), ("", 0, 5)]  # listener, first and last day
    rows = [(u, s * DAY, "Home", "free") for u, s, _ in lives] + [(u, e * DAY + 5, "Cancellation Confirmation", "paid") for u, _, e in lives if e]
    rows.append(("c", 10 * DAY, "Home", "paid"))
    got = listener_reports.listener_survival_curve(spark.createDataFrame(rows, "user_id string, ts long, page string, level string"))
    assert [tuple(r) for r in got.orderBy("days").collect()] == [("free", 2, 5, 2, pytest.approx(0.6)), ("free", 8, 2, 1, pytest.approx(0.3))]


def groups_by_hand(links):
    first = {n: n for n, _ in links}
    for _ in first:
        for _, key in links:
            members = [n for n, k in links if k == key]
            least = min(first[n] for n in members)
            first.update(dict.fromkeys(members, least))
    return first


def test_chains_of_any_length_are_one_group(spark):
    rng = random.Random(6)
    names = [f"s{rng.randrange(10**6):06d}" for _ in range(60)]
    chain = [(a, f"k{i}") for i, pair in enumerate(zip(names[:40], names[1:40])) for a in pair]
    loose = [(rng.choice(names[40:]), f"x{rng.randrange(25)}") for _ in range(25)]
    got = linked_groups(spark.createDataFrame([*chain, *loose, (None, "k1"), ("s", None)], "node string, key string")).collect()
    assert {r["node"]: r["first"] for r in got} == groups_by_hand(chain + loose)


def test_plays_count_once_per_song(spark):
    records = [("S3", "É b", " One"), ("S2", "é B ", "one"), ("S2", "x", "two"), ("S1", "X", "Two"), ("S9", "x", "three"), ("S8", None, "one")]
    events = [("é b", "ONE"), ("é b", "ONE"), ("X ", "two"), ("x", None), ("x", "four"), ("\tx", "three")]
    got = catalogue_reports.canonical_songs(
        spark.createDataFrame(records, "song_id string, artist_name string, title string"),
        spark.createDataFrame(events, "artist string, song string"),
    )
    assert sorted(map(tuple, got.collect())) == [("S1", "S1", 3, 3), ("S2", "S1", 3, 3), ("S3", "S1", 3, 3), ("S8", "S8", 1, 0), ("S9", "S9", 1, 0)]


def test_a_table_with_a_bad_row_ends_the_strict_run(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/listen_events.parquet").limit(50)
    songs = [("SO1", "Glass", "AR1", "A" * 401, 2000, 1.0), ("SO2", "T" * 299 + "é", "AR2", "B", 2000, 1.0), ("SO3", None, "AR2", "B", 2000, 1.0)]
    catalogue = spark.createDataFrame(songs, "song_id string, title string, artist_id string, artist_name string, year int, duration double")
    catalogue = catalogue.selectExpr("*", "'' as artist_location", "double(null) as artist_latitude", "double(null) as artist_longitude")
    wh = Warehouse(spark, new_run_dir(spark, "strict-test"), buckets=2)
    got = {r[0]: tuple(r[1:]) for r in warehouse.populate_star_strict(wh, events, catalogue).collect()}
    assert got["songs"] == (3, 2, 0) and got["artists"] == (2, 1, 0) and got["time"][1:] == (0, 0)
    assert got["users"][2] == got["users"][0] == wh.table("users").count() > 0
    assert wh.table("songs").count() == wh.table("artists").count() == wh.table("time").count() == 0
