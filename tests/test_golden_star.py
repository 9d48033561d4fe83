"""End to end on a tiny hand-made data set: raw JSON lines and catalogue files
through staging into the star, then the three star questions.

All names, ids and values below are made up for the test.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.plans import star_queries, warehouse
from starmart.session import new_run_dir

GOLDEN_MAP = [
    "$['artist']", "$.auth", "$.user.first", "$.user.gender", "$.item", "$.user.last", "$.length",
    "$.level", "$.location", "$.method", "$.page", "$.registration", "$.session", "$['song']",
    "$.status", "$.ts", "$.agents[0]", "$.user.id",
]

# Sunday's last millisecond, a level change, a repeated timestamp, an anonymous play,
# an event with no song, a case mismatch and a match on a non-play page.
GOLDEN_EVENTS = [
    {"artist": "Ann", "song": "Alpha", "ts": 1546214399999, "session": 10, "item": 0, "level": "free", "page": "NextSong",
     "auth": "Logged In", "method": "PUT", "status": 200, "user": {"id": "1", "first": "F1", "last": "L1", "gender": "F"},
     "length": 200.5, "registration": 1.540919166796e12, "location": "Oslo", "agents": ["Agent/1"]},
    {"artist": "Ann", "song": "Alpha", "ts": 1546214400000, "session": 11, "item": 0, "level": "paid", "page": "NextSong",
     "auth": "Logged In", "method": "PUT", "status": 200, "user": {"id": "1", "first": "F1", "last": "L1", "gender": "F"}},
    {"artist": "Bob", "song": "Alpha", "ts": 1546214400000, "session": 20, "item": 0, "level": "free", "page": "NextSong",
     "auth": "Logged In", "method": "PUT", "status": 200, "user": {"id": 2, "first": "F2", "last": "L2", "gender": "F"}},
    {"artist": "Ann", "song": "Beta", "ts": 1546251300123, "session": 30, "item": 0, "level": "free", "page": "NextSong",
     "auth": "Logged Out", "method": "PUT", "status": 200, "user": {"id": ""}},
    {"artist": None, "song": None, "ts": 1546329600000, "session": 21, "item": 0, "level": "free", "page": "Home",
     "auth": "Logged In", "method": "GET", "status": 200, "user": {"id": "2", "first": "F2", "last": "L2", "gender": "F"}},
    {"artist": "ann", "song": "Alpha", "ts": 1546689600000, "session": 40, "item": 0, "level": "paid", "page": "NextSong",
     "auth": "Logged In", "method": "PUT", "status": 200, "user": {"id": "3", "first": "F3", "last": "L3", "gender": "F"}},
    {"artist": "Ann", "song": "Beta", "ts": 1546689600001, "session": 22, "item": 0, "level": "free", "page": "Like",
     "auth": "Logged In", "method": "PUT", "status": 200, "user": {"id": "2", "first": "F2", "last": "L2", "gender": "F"}},
]

# An artist with two versions, a shared title, an exact duplicate, an unplayed song, an extra key.
GOLDEN_SONGS = [
    {"song_id": "SO1", "num_songs": 1, "title": "Alpha", "artist_id": "AR1", "artist_name": "Ann", "artist_location": "Oslo",
     "artist_latitude": 59.91, "artist_longitude": 10.75, "year": 2001, "duration": 200.5},
    {"song_id": "SO2", "num_songs": 1, "title": "Beta", "artist_id": "AR1", "artist_name": "Ann", "artist_location": "",
     "artist_latitude": None, "artist_longitude": None, "year": 0, "duration": 180.49},
    {"song_id": "SO3", "num_songs": 1, "title": "Alpha", "artist_id": "AR2", "artist_name": "Bob", "artist_location": "Lima",
     "artist_latitude": -12.5, "artist_longitude": -77.04, "year": 1999, "duration": 99.9},
    {"song_id": "SO3", "num_songs": 1, "title": "Alpha", "artist_id": "AR2", "artist_name": "Bob", "artist_location": "Lima",
     "artist_latitude": -12.5, "artist_longitude": -77.04, "year": 1999, "duration": 99.9},
    {"song_id": "SO4", "num_songs": 1, "title": "Gamma", "artist_id": "AR3", "artist_name": "Cy", "artist_location": "Rome",
     "artist_latitude": 41.9, "artist_longitude": 12.49, "year": 2010, "duration": 300, "extra": True},
]


def golden_sources(spark):
    lines = spark.createDataFrame(
        [("log-data/2018/12/2018-12-30-events.json", i + 1, json.dumps(e)) for i, e in enumerate(GOLDEN_EVENTS)],
        "log_file string, line_no int, line string",
    )
    files = spark.createDataFrame(
        [(f"song-data/A/B/{i}/TR{i}.json", json.dumps(s) + "\n") for i, s in enumerate(GOLDEN_SONGS)],
        "path string, body string",
    )
    maps = spark.createDataFrame([("golden", i, p) for i, p in enumerate(GOLDEN_MAP)], "map_name string, position int, json_path string")
    return lines, maps, files


@pytest.fixture(scope="module")
def golden_wh(spark):
    lines, maps, files = golden_sources(spark)
    wh = warehouse.Warehouse(spark, new_run_dir(spark, "golden"))
    warehouse.load_staging_events(wh, lines, maps, map_name="golden")
    warehouse.load_staging_songs(wh, files)
    warehouse.populate_star(wh)
    return wh


def ts(s):
    return datetime.fromisoformat(s)


def test_songplays(golden_wh):
    rows = golden_wh.table("songplays").collect()
    got = sorted((r.start_time, r.user_id, r.level, r.song_id, r.artist_id, r.session_id, r.location, r.user_agent) for r in rows)
    assert got == [
        (ts("2018-12-30 23:59:59.999"), 1, "free", "SO1", "AR1", 10, "Oslo", "Agent/1"),
        (ts("2018-12-31 00:00:00"), 1, "paid", "SO1", "AR1", 11, None, None),
        (ts("2018-12-31 00:00:00"), 2, "free", "SO3", "AR2", 20, None, None),
        (ts("2018-12-31 00:00:00"), 2, "free", "SO3", "AR2", 20, None, None),
        (ts("2018-12-31 10:15:00.123"), None, "free", "SO2", "AR1", 30, None, None),
        (ts("2019-01-05 12:00:00.001"), 2, "free", "SO2", "AR1", 22, None, None),
    ]
    ids = [r.songplay_id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) >= 0


def test_time(golden_wh):
    got = sorted(tuple(r) for r in golden_wh.table("time").collect())
    assert got == [
        (ts("2018-12-30 23:59:59.999"), 23, 30, 52, 12, 2018, 0),
        (ts("2018-12-31 00:00:00"), 0, 31, 1, 12, 2018, 1),
        (ts("2018-12-31 10:15:00.123"), 10, 31, 1, 12, 2018, 1),
        (ts("2019-01-01 08:00:00"), 8, 1, 1, 1, 2019, 2),
        (ts("2019-01-05 12:00:00"), 12, 5, 1, 1, 2019, 6),
        (ts("2019-01-05 12:00:00.001"), 12, 5, 1, 1, 2019, 6),
    ]


def test_dimensions(golden_wh):
    users = sorted(tuple(r) for r in golden_wh.table("users").collect())
    assert users == [(1, "F1", "L1", "F", "free"), (1, "F1", "L1", "F", "paid"), (2, "F2", "L2", "F", "free"), (3, "F3", "L3", "F", "paid")]
    songs = sorted((r.song_id, r.title, r.artist_id, r.year, int(r.duration)) for r in golden_wh.table("songs").collect())
    assert songs == [("SO1", "Alpha", "AR1", 2001, 201), ("SO2", "Beta", "AR1", 0, 180), ("SO3", "Alpha", "AR2", 1999, 100), ("SO4", "Gamma", "AR3", 2010, 300)]
    artists = [
        (r.artist_id, r.name, r.location, None if r.latitude is None else int(r.latitude), None if r.longitude is None else int(r.longitude))
        for r in golden_wh.table("artists").collect()
    ]
    assert len(artists) == 4
    assert set(artists) == {("AR1", "Ann", "Oslo", 60, 11), ("AR1", "Ann", "", None, None), ("AR2", "Bob", "Lima", -13, -77), ("AR3", "Cy", "Rome", 42, 12)}


def test_three_questions(golden_wh):
    sp, users, songs = golden_wh.table("songplays"), golden_wh.table("users"), golden_wh.table("songs")
    q1 = [tuple(r) for r in star_queries.loyal_users(sp, users).collect()]
    assert q1 == [(1, "F1", "L1", 4), (2, "F2", "L2", 3)]
    q2 = [tuple(r) for r in star_queries.top_listening_slots(sp, users, songs).collect()]
    assert q2 == [("free", 0, "Alpha", 3), ("free", 12, "Beta", 1), ("free", 23, "Alpha", 1), ("paid", 0, "Alpha", 1), ("paid", 23, "Alpha", 1)]
    q3 = star_queries.hour_title_cube(sp, songs).collect()
    expected = {
        (None, "Alpha", 4), (None, "Beta", 2), (0, None, 3), (10, None, 1), (12, None, 1), (23, None, 1),
        (0, "Alpha", 3), (10, "Beta", 1), (12, "Beta", 1), (23, "Alpha", 1), (None, None, 6),
    }
    assert {tuple(r) for r in q3} == expected and len(q3) == 11


def test_empty_fact_cube(spark, golden_wh):
    empty = golden_wh.table("songplays").where(F.lit(False))
    songs = golden_wh.table("songs")
    assert [tuple(r) for r in star_queries.hour_title_cube(empty, songs).collect()] == [(None, None, 0)]
    assert star_queries.hour_title_cube_single_pass(empty, songs).count() == 0
    assert star_queries.loyal_users(empty, golden_wh.table("users")).count() == 0


def test_rerun_appends(spark):
    lines, maps, files = golden_sources(spark)
    wh = warehouse.Warehouse(spark, new_run_dir(spark, "golden-rerun"))
    for _ in range(2):
        warehouse.load_staging_events(wh, lines, maps, map_name="golden")
        warehouse.load_staging_songs(wh, files)
        warehouse.populate_star(wh)
    counts = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    assert counts == {"staging_events": 14, "staging_songs": 10, "songplays": 30, "users": 8, "songs": 8, "artists": 8, "time": 12}
    ids = [r.songplay_id for r in wh.table("songplays").collect()]
    assert len(set(ids)) == 30


def test_restart_inside_a_step(spark):
    lines, maps, files = golden_sources(spark)
    wh = warehouse.Warehouse(spark, new_run_dir(spark, "golden-restart"))

    class Stop(Exception):
        pass

    def stop(step):
        if step == "users":
            raise Stop()

    def run(hook=None):
        warehouse.load_staging_events(wh, lines, maps, map_name="golden", run_id="r1", before_commit=hook)
        warehouse.load_staging_songs(wh, files, run_id="r1", before_commit=hook)
        warehouse.populate_star(wh, run_id="r1", before_commit=hook)

    with pytest.raises(Stop):
        run(stop)
    run()
    counts = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    assert counts == {"staging_events": 7, "staging_songs": 5, "songplays": 6, "users": 4, "songs": 4, "artists": 4, "time": 6}


def test_reset_empties_all_tables(spark):
    lines, maps, files = golden_sources(spark)
    wh = warehouse.Warehouse(spark, new_run_dir(spark, "golden-reset"))
    warehouse.load_staging_songs(wh, files)
    assert wh.table("staging_songs").count() == 5
    wh.reset()
    counts = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    assert set(counts.values()) == {0}
