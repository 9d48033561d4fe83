"""Loader edge cases: one change to an otherwise valid input per case.

Every record here is made up for the test.
"""

import json

import pytest
from pyspark.sql import functions as F

from starmart.plans import warehouse
from starmart.session import new_run_dir
from starmart.sources import field_maps, staging

V3 = [
    "$.track.artist", "$.auth", "$.user.firstName", "$.user.gender", "$.session.item", "$.user.lastName",
    "$.track.length", "$.level", "$.user.location", "$.method", "$.page", "$.user.registration", "$.session.id",
    "$.track.song", "$.status", "$.ts", "$.userAgent", "$.user.id",
]

BASE = {
    "ts": 1541086622104, "auth": "Logged In", "page": "NextSong", "method": "PUT", "status": 200, "level": "free",
    "user": {"id": 17, "firstName": "Ana", "lastName": "Bo", "gender": "F", "location": "Town, XX", "registration": 1.5e12},
    "session": {"id": 306, "item": 0}, "track": {"artist": "Some Band", "song": "A Song", "length": 144.5},
    "userAgent": "\"Agent\"",
}


def variant(**changes):
    rec = json.loads(json.dumps(BASE))
    for path, value in changes.items():
        cur = rec
        *head, last = path.split("__")
        for h in head:
            cur = cur[h]
        if value is ...:
            del cur[last]
        else:
            cur[last] = value
    return json.dumps(rec)


def rejects_of(spark, lines):
    df = spark.createDataFrame([("log-data/f.json", i + 1, t) for i, t in enumerate(lines)], "log_file string, line_no int, line string")
    staged = staging.stage_events(df, V3)
    rej = {(r.location, r.reason, r.column_name) for r in staging.event_rejects(staged).collect()}
    valid = staging.valid_rows(staged, staging.STAGING_EVENTS).collect()
    return rej, valid


def test_valid_record_converts(spark):
    rej, valid = rejects_of(spark, [variant()])
    assert rej == set()
    (row,) = valid
    assert row.user_id == 17 and row.ts == 1541086622104 and row.session_id == 306 and row.item_in_session == 0
    assert int(row.length) == 145 and int(row.registration) == 1500000000000 and row.user_agent == '"Agent"'


@pytest.mark.parametrize(
    "line,expected",
    [
        ('{"ts": 1541086622104, "auth": "Logged', ("1", "malformed", None)),
        ("[1, 2]", ("1", "malformed", None)),
        (variant(ts=...), ("1", "not_null", "ts")),
        (variant(user__id="x17"), ("1", "type", "user_id")),
        (variant(status=40000), ("1", "type", "status")),
        (variant(user__gender="FF"), ("1", "width", "gender")),
        (variant(user__gender="é"), ("1", "width", "gender")),
        (variant(page="P" * 21, user__id="x"), ("1", "width", "page")),
    ],
)
def test_first_fault(spark, line, expected):
    rej, valid = rejects_of(spark, [line])
    assert rej == {expected}
    assert valid == []


def test_user_id_forms_convert_alike(spark):
    rej, valid = rejects_of(spark, [variant(user__id="17"), variant(user__id=17), variant(user__id="")])
    assert rej == set()
    assert sorted((r.user_id is None, r.user_id) for r in valid) == [(False, 17), (False, 17), (True, None)]


def test_two_objects_on_one_line_and_blank_lines(spark):
    two = variant() + variant(user__id="18")
    spaced = variant() + "  " + variant(user__id="19")
    tricky = variant(track__song="a}{b")
    rej, valid = rejects_of(spark, [two, "", "   ", spaced, tricky])
    assert rej == set()
    assert sorted(r.user_id for r in valid) == [17, 17, 17, 18, 19]
    assert "a}{b" in {r.song for r in valid}


def test_escapes_decoded_and_text_kept(spark):
    line = variant(track__artist="  Café ")
    assert "\\u00e9" in line
    _, valid = rejects_of(spark, [line])
    assert valid[0].artist == "  Café "


def test_field_map_checks(spark):
    rows = [("good", i, p) for i, p in enumerate(V3)]
    rows += [("short", i, p) for i, p in enumerate(V3[:17])]
    rows += [("gap", i if i < 17 else 18, p) for i, p in enumerate(V3)]
    rows += [("badpath", i, p if i else "track.artist") for i, p in enumerate(V3)]
    df = spark.createDataFrame(rows, "map_name string, position int, json_path string")
    got = {r.map_name: (r.n_paths, r.valid, r.problem) for r in field_maps.field_map_check(df).collect()}
    assert got == {
        "good": (18, True, None), "short": (17, False, "wrong_count"),
        "gap": (18, False, "bad_position"), "badpath": (18, False, "bad_path"),
    }
    with pytest.raises(field_maps.FieldMapError):
        field_maps.resolve_paths(df, "short")


def test_song_files(spark):
    ok = {"song_id": "SOA", "num_songs": 1, "title": "T", "artist_id": "ARA", "artist_name": "N",
          "artist_location": "", "artist_latitude": None, "artist_longitude": 2.5, "year": "1987", "duration": 10.5}
    title_key = dict(ok)
    title_key["Title"] = title_key.pop("title")
    no_loc = dict(ok)
    del no_loc["artist_location"]
    files = [
        ("song-data/a/1.json", json.dumps(ok) + "\n"),
        ("song-data/a/2.json", json.dumps(title_key)),
        ("song-data/b/3.json", json.dumps(ok) + json.dumps(no_loc)),
        ("song-data/b/4.json", ""),
        ("song-data/b/5.json", '{"song_id": '),
    ]
    df = spark.createDataFrame(files, "path string, body string")
    staged = staging.stage_songs(df)
    rej = {(r.source, r.location, r.reason, r.column_name) for r in staging.song_rejects(staged).collect()}
    assert rej == {
        ("song-data/a/2.json", "1", "not_null", "title"),
        ("song-data/b/3.json", "2", "not_null", "artist_location"),
        ("song-data/b/5.json", "1", "malformed", None),
    }
    valid = staging.valid_rows(staged, staging.STAGING_SONGS).collect()
    assert len(valid) == 2 and {r.year for r in valid} == {1987} and {int(r.duration) for r in valid} == {11}
    assert {int(r.artist_longitude) for r in valid} == {3}


def test_violation_counts_count_every_fault(spark):
    lines = [variant(ts=..., status=40000), variant(user__gender="FF"), "{broken"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "log_file string, line_no int, line string")
    songs = spark.createDataFrame([], "path string, body string")
    got = {(r.target, r.column_name, r.kind): r.violations for r in staging.staging_violation_counts(df, V3, songs).collect()}
    assert got == {
        ("staging_events", "ts", "not_null"): 1,
        ("staging_events", "status", "type"): 1,
        ("staging_events", "gender", "width"): 1,
        ("staging_events", None, "malformed"): 1,
    }


def test_strict_load_appends_nothing(spark):
    lines = spark.createDataFrame([("f", 1, variant()), ("f", 2, variant(status=40000))], "log_file string, line_no int, line string")
    maps = spark.createDataFrame([("m", i, p) for i, p in enumerate(V3)], "map_name string, position int, json_path string")
    wh = warehouse.Warehouse(spark, new_run_dir(spark, "strict"))
    with pytest.raises(warehouse.LoadRejected):
        warehouse.load_staging_events(wh, lines, maps, map_name="m", strict=True)
    assert wh.table("staging_events").count() == 0
    good = lines.where(F.col("line_no") == 1)
    warehouse.load_staging_events(wh, good, maps, map_name="m", strict=True)
    assert wh.table("staging_events").count() == 1
