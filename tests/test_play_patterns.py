"""Skip rates and automated listening, on the small tables and on made-up plays."""

import math

from starmart import jobs
from starmart.plans import play_patterns

from tests.helpers import bag, duck

PLAY = (
    "ts bigint, user_id string, session_id int, item_in_session int, page string, auth string, method string, status int, level string, "
    "first_name string, last_name string, gender string, location string, registration double, user_agent string, artist string, "
    "song string, length double, received_at timestamp"
)


def plays(spark, rows):
    """Made-up plays from (ts, user_id, session_id, artist, song, length), each delivered twice."""
    full = [
        (ts, user, session, 0, "NextSong", "Logged In", "PUT", 200, "free", *[None] * 6, artist, song, length)
        for ts, user, session, artist, song, length in rows
    ]
    once = spark.createDataFrame(full, PLAY.rsplit(",", 1)[0])
    return once.selectExpr("*", "explode(array(timestamp_millis(ts + 5), timestamp_millis(ts + 9))) as received_at")


def test_skip_rates_match_sql(spark, small_dir):
    got = bag(jobs.track_skip_rates(spark, small_dir).collect())
    assert got == bag(duck(small_dir, play_patterns.TRACK_SKIP_RATES_SQL)) and len(got) > 1


def test_skip_is_judged_by_the_next_play_of_the_session(spark):
    rows = [
        (0, "1", 7, "a", "heard", 200.123),
        (200_123, "1", 7, "a", "cut", 100.0),  # starts exactly at the end of the first
        (200_123, "1", 7, None, None, 500.0),  # starts together with the one before; both are cut by the next
        (250_000, "1", 7, "a", "odd", math.nan),
        (260_000, "1", 7, "a", "odd", None),
        (270_000, "1", 7, "a", "heard", 10.0),  # the last play of its session
        (271_000, "1", 8, "a", "heard", 10.0),
    ]
    got = {tuple(r) for r in play_patterns.track_skip_rates(plays(spark, rows)).collect()}
    assert got == {("a", "heard", 1, 0, 0.0), ("a", "cut", 1, 1, 1.0), (None, None, 1, 1, 1.0)}


def test_machines_are_told_from_people(spark):
    day, minute = 86_400_000, 60_000
    machine = [(i * 31_000, "machine", 1, "x", "loop", 180.0) for i in range(2500)]
    farm = [(i * 50_000 + i % 7 * 1000, "farm", i % 3, "x", "loop", 180.0) for i in range(60)]
    person = [(d * day + i * (3 * minute + i * 997), "person", 10 + d, "x", f"song {i}", 180.0) for d in range(6) for i in range(15)]
    fan = [(d * day + i * (3 * minute + i * 1997), "fan", 20 + d, "x", "favourite", 180.0) for d in range(6) for i in range(15)]
    rare = [(i * 31_000, "rare", 30, "x", "loop", 180.0) for i in range(play_patterns.LEAST_PLAYS - 1)]
    found = {r["user_id"]: r for r in play_patterns.artificial_streams(plays(spark, machine + farm + person + fan + rare)).collect()}
    assert {u: r["automated"] for u, r in found.items()} == {"machine": True, "farm": True, "person": False, "fan": False}
    assert found["machine"]["plays"] == 2500 and found["machine"]["busiest_day_hours"] == 22
    assert found["machine"]["even_gap_share"] == 1 and found["machine"]["parallel_share"] == 0
    assert found["farm"]["parallel_share"] > 0.9 and found["fan"]["signals"] == 1


def test_no_events(spark):
    none = plays(spark, [])
    assert play_patterns.track_skip_rates(none).collect() == [] == play_patterns.artificial_streams(none).collect()
