"""Changes to a filled warehouse, on a few made-up log lines and catalogue files."""

import datetime
import glob
import json

import pytest
from pyspark.sql import functions as F

from starmart.plans import changes, warehouse
from starmart.plans.stored_answers import stored_star_answers
from starmart.plans.warehouse import Warehouse
from starmart.session import new_run_dir
from starmart.streaming.warehouse_stream import stream_warehouse

from tests.helpers import bag, duck_frames, planned

TABLES = warehouse.STEPS
DAYS = ["2018-11-01", "2018-11-02", "2018-11-03"]


class Stop(RuntimeError):
    pass


def stop(_step):
    raise Stop


def event(user, ts, track=None, level="free", **flat):
    """A made-up listener's event in the present nested form."""
    artist, song = track or (None, None)
    record = {
        "ts": ts, "auth": "Logged In", "page": "NextSong" if track else "Home", "method": "PUT", "status": 200, "level": level,
        "user": {"id": user, "firstName": f"N{user}", "lastName": "L", "gender": "F", "location": "Here", "registration": 1.5e12},
        "session": {"id": 7, "item": 1}, "track": {"artist": artist, "song": song, "length": 200.5}, "userAgent": "made-up",
    }
    return json.dumps(record | flat)


def song(n, artist, title, **more):
    return json.dumps({
        "song_id": f"SO{n}", "num_songs": 1, "title": title, "artist_id": f"AR{artist}", "artist_name": artist,
        "artist_location": "", "artist_latitude": None, "artist_longitude": 1.5, "year": 2000, "duration": 200.5,
    } | more)


@pytest.fixture(scope="module")
def lines(spark):
    start, rows = 1541030400000, []
    for d, day in enumerate(DAYS):
        for w in range(2):
            texts = [event(u % 3 or "", start + 86400000 * d + 1000 * (u % 5), ("A", "x") if u % 2 else ("B", f"y{w}")) for u in range(6)]
            texts += [event(1, start + 86400000 * d + 99, level="paid" if d == 1 else "free"), "{broken", " "]
            rows += [(f"log-data/{day}-events-w{w}.json", n + 1, t) for n, t in enumerate(texts)]
    rows.append(("log-data/undated.json", 1, event(9, start)))
    return spark.createDataFrame(rows, "log_file string, line_no int, line string")


@pytest.fixture(scope="module")
def songs(spark):
    bodies = [song(1, "A", "x"), song(1, "A", "x"), song(2, "A", "x", year=1999), song(3, "B", "y0"), song(4, "B", "y1"), song(5, "C", "z"), "{"]
    return spark.createDataFrame([(f"song-data/{i}.json", b) for i, b in enumerate(bodies)], "path string, body string")


@pytest.fixture(scope="module")
def maps(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/field_maps.parquet")


def new(spark):
    return Warehouse(spark, new_run_dir(spark, "changes-test"), buckets=2)


def contents(wh):
    return {t: bag(wh.table(t).drop("songplay_id").collect()) for t in TABLES} | {"rejects": bag(wh.quarantine().collect())}


@pytest.fixture(scope="module")
def loaded_once(spark, lines, maps, songs):
    wh = new(spark)
    warehouse.run_etl(wh, lines, maps, songs)
    return contents(wh)


def unique_ids(wh):
    ids = [r[0] for r in wh.table("songplays").select("songplay_id").collect()]
    return len(ids) == len(set(ids))


def test_catalogue_may_arrive_after_its_plays(spark, lines, maps, songs, loaded_once):
    wh = new(spark)
    warehouse.run_etl(wh, lines, maps, songs.where("path < 'song-data/2'"))
    later = songs.where("path >= 'song-data/2'")
    first = {r[0]: r[1:] for r in changes.load_catalogue_delivery(wh, later, maps).collect()}
    assert contents(wh) == loaded_once and unique_ids(wh)
    assert {t: sum(n) for t, n in first.items()} == {t: loaded_once[t].total() for t in first}
    assert all(r.rows_added == 0 for r in changes.load_catalogue_delivery(wh, songs, maps).collect())
    assert contents(wh) == loaded_once


def test_stream_equals_one_load_after_a_stop(spark, lines, maps, songs, loaded_once):
    wh, folders = new(spark), [new_run_dir(spark, "lines"), new_run_dir(spark, "songs")]
    for day in [*DAYS, "undated"]:
        lines.where(F.col("log_file").contains(day)).coalesce(1).write.mode("append").parquet(folders[0])
    for few in ("[0-2]", "[3-4]", "[5-9]"):
        songs.where(F.col("path").rlike(few)).coalesce(1).write.mode("append").parquet(folders[1])
    steps = []

    def stop_in_the_second(step):
        steps.append(step)
        if len(steps) == 2:
            raise Stop

    with pytest.raises(Exception):
        stream_warehouse(wh, *folders, maps, 1, before_commit=stop_in_the_second)
    stream_warehouse(Warehouse(spark, wh.base, 2), *folders, maps, 1)
    assert contents(wh) == loaded_once and unique_ids(wh)


def test_replaced_days_equal_one_load_of_the_finished_files(spark, lines, maps, songs):
    catalogue = spark.createDataFrame([("A", "x", "SO1", "AR1"), ("B", "y1", "SO4", "AR2")], "artist_name string, title string, song_id string, artist_id string")
    whole, wh = new(spark), new(spark)
    changes.load_log_days(whole, lines, maps, catalogue)
    early = lines.where("line_no <= 4 or line like '%paid%'").withColumn("line", F.replace("line", F.lit('"level": "paid"'), F.lit('"level": "gone"')))
    changes.load_log_days(wh, early, maps, catalogue)
    ids = {r[0] for r in wh.table("songplays").where("day(start_time) = 1").select("songplay_id").collect()}
    before = contents(wh)
    with pytest.raises(Stop):
        changes.load_log_days(wh, lines, maps, catalogue, [DAYS[1]], before_commit=stop)
    assert contents(wh) == before
    report = changes.load_log_days(wh, lines, maps, catalogue, [DAYS[1]]).collect()
    assert [tuple(r) for r in report] == [(datetime.date(2018, 11, 2), 10, 14, 6, 9)]
    assert ids <= {r[0] for r in wh.table("songplays").select("songplay_id").collect()}
    changes.load_log_days(wh, lines, maps, catalogue)
    assert contents(wh) == contents(whole) and unique_ids(wh)
    again = changes.load_log_days(wh, lines, maps, catalogue).collect()
    assert all(r.staged_before == r.staged_after and r.facts_before == r.facts_after for r in again)
    assert contents(wh) == contents(whole)


def test_erased_listeners_leave_no_trace(spark, lines, maps, songs):
    wh = new(spark)
    warehouse.run_etl(wh, lines, maps, songs)
    facts = {r["songplay_id"]: r for r in wh.table("songplays").collect()}
    staged = wh.table("staging_events").collect()
    listeners = spark.createDataFrame([("1",), ("1",), ("404",), ("x",), (None,)], "user_id string")
    with pytest.raises(Stop):
        changes.erase_listeners(wh, listeners, before_commit=stop)
    assert wh.table("staging_events").count() == len(staged)
    removed = {r[0]: r[1] for r in changes.erase_listeners(wh, listeners).collect()}
    left = [r for r in staged if r["user_id"] != 1]
    assert bag(wh.table("staging_events").collect()) == bag(left) and removed["staging_events"] == len(staged) - len(left)
    assert {r["songplay_id"]: r for r in wh.table("songplays").collect()} == {i: r for i, r in facts.items() if r["user_id"] != 1}
    assert {r["user_id"] for r in wh.table("users").collect()} == {2, 9}
    assert wh.table("time").count() == len({r["ts"] for r in left})
    assert all(r["rows_removed"] == 0 for r in changes.erase_listeners(wh, listeners).collect())
    on_disk = glob.glob(f"{wh.root}/*/**/*.parquet", recursive=True)
    assert len(on_disk) > 7
    for path in on_disk:
        file = spark.read.parquet(path)
        assert "user_id" not in file.columns or file.where("user_id = 1").isEmpty()
    assert wh.remove_unused() == []


def test_remaining_facts_stay_in_the_order_of_their_files(spark, lines, maps, songs, monkeypatch):
    wh = new(spark)
    warehouse.run_etl(wh, lines, maps, songs)
    buckets = sorted(r["bucket"] for r in changes.data_files(wh, "songplays").collect())
    shuffled, laid_out = [], wh._laid_out
    monkeypatch.setattr(wh, "_laid_out", lambda df, spec: shuffled.append(spec and spec.name) or laid_out(df, spec))
    removed = {r[0]: r[1] for r in changes.erase_listeners(wh, spark.createDataFrame([("1",)], "user_id string")).collect()}
    assert removed["songplays"] > 0 and "songplays" not in shuffled
    after = [r["bucket"] for r in changes.data_files(wh, "songplays").collect()]
    assert len(after) == len(set(after)) and set(after) <= set(buckets)
    for r in changes.data_files(wh, "songplays").collect():
        times = [x["start_time"] for x in spark.read.parquet(r["path"]).collect()]
        assert times == sorted(times)


def test_merged_files_hold_the_same_rows(spark, lines, maps, songs):
    wh = new(spark)
    for _ in range(2):
        warehouse.run_etl(wh, lines, maps, songs)
    before = {t: bag(wh.table(t).collect()) for t in TABLES}
    with pytest.raises(Stop):
        changes.compact(wh, before_commit=stop)
    report = {r["table_name"]: r for r in changes.compact(wh).collect()}
    assert {t: bag(wh.table(t).collect()) for t in TABLES} == before
    for t in TABLES:
        files = changes.data_files(wh, t).collect()
        assert len(files) == report[t]["files_after"] <= report[t]["files_before"]
        assert len({f["bucket"] for f in files}) == len(files) <= 2
        assert report[t]["row_count"] == before[t].total()
    loads = {t: wh.loads(t) for t in TABLES}
    changes.compact(wh)
    assert {t: wh.loads(t) for t in TABLES} == loads
    for t in ("songplays", "time"):  # as if these files were far over the target size
        split = changes._merged(wh, t, list(loads[t]), changes.data_files(wh, t), 1000)
        assert bag(split.drop("load_part").collect()) == before[t]
        assert split.rdd.getNumPartitions() > len(changes.data_files(wh, t).collect())
    check_stored_answers(wh, 10)


def check_stored_answers(wh, k):
    """The answers equal plain joins of the stored tables."""
    stored = {t: wh.table(t).toPandas() for t in ("songplays", "users", "songs", "time")}
    f, u, s, t = "FROM songplays f ", "JOIN users u USING (user_id) ", "JOIN songs s USING (song_id) ", "JOIN time t USING (start_time) "
    want = duck_frames(stored, f"""
        SELECT 'loyal', user_id, u.first_name, u.last_name, NULL, NULL, NULL, count(*) {f}{u} GROUP BY ALL UNION ALL
        (SELECT 'slots', NULL, NULL, NULL, u.level, hour, title, count(*) AS n {f}{u}{s}{t} GROUP BY ALL ORDER BY n DESC, u.level, hour, title LIMIT {k})
        UNION ALL SELECT 'cube', NULL, NULL, NULL, NULL, NULL, NULL, count(*) {f} UNION ALL
        SELECT 'cube', NULL, NULL, NULL, NULL, NULL, title, count(*) {f}{s} GROUP BY ALL UNION ALL
        SELECT 'cube', NULL, NULL, NULL, NULL, hour, NULL, count(*) {f}{t} GROUP BY ALL UNION ALL
        SELECT 'cube', NULL, NULL, NULL, NULL, hour, title, count(*) {f}{s}{t} GROUP BY ALL""")
    assert bag(stored_star_answers(wh, k).collect()) == bag(want)


def test_corrected_catalogue_changes_only_what_differs(spark, lines, maps, songs):
    wh, fresh = new(spark), new(spark)
    warehouse.run_etl(wh, lines, maps, songs)
    ids = {r["songplay_id"]: tuple(r)[1:] for r in wh.table("songplays").collect()}
    bodies = [song(1, "A", "x"), song(2, "A", "x", year=1999), song(3, "B", "y1"), song(4, "B", "y1"), song(6, "A", "x"), song(7, "A", None)]
    fields = "song_id string, num_songs int, title string, artist_id string, artist_name string, artist_location string, " \
        "artist_latitude double, artist_longitude double, year int, duration double"
    records = spark.createDataFrame([(b,) for b in bodies], "body string").select(F.from_json("body", fields).alias("r")).select("r.*")
    with pytest.raises(Stop):
        changes.sync_catalogue(wh, records, before_commit=stop)
    report = {r[0]: tuple(r)[1:] for r in changes.sync_catalogue(wh, records).collect()}
    files = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string")
    warehouse.run_etl(fresh, lines, maps, files)
    got, want = contents(wh), contents(fresh)
    assert {t: got[t] for t in TABLES} == {t: want[t] for t in TABLES} and unique_ids(wh)
    assert report["staging_songs"] == (6, 3, 2, 5) and report["songs"][1:3] == (2, 2)
    now = {r["songplay_id"]: tuple(r)[1:] for r in wh.table("songplays").collect()}
    stayed = ids.keys() & now.keys()
    assert all(ids[i] == now[i] for i in stayed)
    assert report["songplays"] == (len(ids), len(ids) - len(stayed), len(now) - len(stayed), len(now))
    assert len(ids) - len(stayed) == (bag(ids.values()) - bag(now.values())).total()
    again = changes.sync_catalogue(wh, records).collect()
    assert all(r["rows_removed"] == r["rows_added"] == 0 for r in again) and contents(wh) == got


def test_a_run_is_taken_back_whole(spark, lines, maps, songs, loaded_once):
    wh = new(spark)
    warehouse.run_etl(wh, lines, maps, songs)
    ids = bag(wh.table("songplays").collect())
    warehouse.run_etl(wh, lines, maps, songs)
    later = Warehouse(spark, wh.base, 2)
    run = changes.last_run(later)
    for _ in range(2):
        changes.take_back(later, run)
        assert contents(wh) == loaded_once and bag(wh.table("songplays").collect()) == ids
    assert changes.last_run(later) != run
    later.reset()
    opened = Warehouse(spark, wh.base, 2)
    assert all(opened.table(t).count() == 0 for t in TABLES)
    warehouse.run_etl(opened, lines, maps, songs)
    assert contents(opened) == loaded_once


def test_quarantined_lines_are_tried_again(spark, maps):
    old = {"firstName": "N", "lastName": "L", "gender": "F", "itemInSession": 1, "sessionId": 7, "userId": 5, "location": None, "registration": 1}
    both = json.dumps(json.loads(event(5, 1)) | old)
    nested, bad = event(6, 2), event(7, 3, status=40000)
    texts = [both, nested, both + nested, nested + bad, "{broken", " ", nested]
    lines = spark.createDataFrame([(f"f{i // 4}", i, t) for i, t in enumerate(texts)], "log_file string, line_no int, line string")
    wh = new(spark)
    warehouse.load_staging_events(wh, lines, maps, "events_v1_flat")
    assert wh.table("staging_events").count() == 2
    got = changes.retry_quarantine(wh, lines, maps, "events_v3")
    assert sorted(map(tuple, got.collect())) == [("f0", 3, 3, 1), ("f1", 2, 1, 1)]
    assert sorted(r["user_id"] for r in wh.table("staging_events").collect()) == [5, 5, 6, 6, 6, 6]
    left = [("staging_events", "f0", "3", "type", "status"), ("staging_events", "f1", "4", "malformed", None)]
    assert sorted(map(tuple, wh.quarantine().collect())) == left
    again = changes.retry_quarantine(wh, lines, maps, "events_v3").collect()
    assert sum(r["records_recovered"] for r in again) == 0
    assert sorted(map(tuple, wh.quarantine().collect())) == left


def test_no_machine_gets_all_quarantined_lines(spark, maps, monkeypatch):
    """Their missing values take next to no room in files, so even millions of lines look small."""
    wh, plans, scratch = new(spark), [], warehouse.Warehouse.scratch
    lines = spark.createDataFrame([("f", i, event(i, i)) for i in range(9)], "log_file string, line_no int, line string")
    warehouse.load_staging_events(wh, lines, maps, "events_v1_flat")
    monkeypatch.setattr(wh, "scratch", lambda df, label: (plans.append(planned(df)), scratch(wh, df, label))[1])
    assert changes.retry_quarantine(wh, lines, maps, "events_v3").first()["records_recovered"] == 9
    assert sum(p.count("SortMergeJoin") for p in plans) >= 4 and not any("BroadcastHashJoin" in p for p in plans)
