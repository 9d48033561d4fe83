"""Hand-made bad input and interrupted runs."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from starmart.functions.jsonframe import explode_records, frame_records
from starmart.operators import history
from starmart.operators.history import users_level_history
from starmart.operators.sequence import with_previous
from starmart.operators.sketches import sample_plays_per_listener
from starmart.plans import maintenance, reports
from starmart.plans.warehouse import Warehouse
from starmart.session import new_run_dir, read_source
from starmart.sources import inventory, raw_files, staging
from tests.helpers import planned


def test_framing_accepts_only_whole_objects(spark):
    lines = {
        '{"a": "x"}] garbage': None,
        '{"a": "} {"},{"a": "y"}': None,
        '{"a": "} {"} {"a": "y"}': ["} {", "y"],
        '{"a": "x"} {"a": "y", "a": "z"}': None,
        '{"a": "x"} {"a": NaN}': None,
        '{"a": "x"},{"a": "y"}] {': None,
        ' {"a": "x"}\t{"a": "y"} ': ["x", "y"],
        "  ": [],
    }
    table = spark.createDataFrame([(k,) for k in lines], "line string")
    got = {k: [] for k in lines}
    for r in explode_records(frame_records(table, "line"), ["line"]).select("line", "__malformed", F.try_variant_get("v", "$.a", "string").alias("a")).collect():
        got[r["line"]] = None if r["__malformed"] else got[r["line"]] + [r["a"]]
    assert got == lines


def test_whole_numbers_and_order_of_faults(spark):
    """Made-up catalogue-free records that hold only a status and a time."""
    paths = [f"$.{c}" for c in staging.STAGING_EVENTS.names]
    rest = '"auth": "a", "item_in_session": 1, "method": "m", "page": "p", "session_id": 1'
    lines = {
        f'{{{rest}, "status": 2e2, "ts": 1.541086622104e12}}': None,
        f'{{{rest}, "status": 200.0, "ts": 1}}': None,
        f'{{{rest}, "status": 200.5, "ts": 1}}': ("type", "status"),
        f'{{{rest}, "status": "2e2", "ts": 1}}': ("type", "status"),
        f'{{{rest}, "status": 4e4, "ts": 1}}': ("type", "status"),
        f'{{{rest}, "ts": 1}} {{{rest}, "status": 40000, "ts": 1}}': ("type", "status"),
        f'{{{rest}, "status": 1}} {{{rest}, "ts": 1}}': ("not_null", "status"),
    }
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "log_file string, line_no int, line string")
    staged = staging.stage_events(table, paths)
    rejects = {int(r["location"]): (r["reason"], r["column_name"]) for r in staging.event_rejects(staged).collect()}
    assert [rejects.get(i) for i in range(len(lines))] == list(lines.values())
    good = staging.valid_rows(staged, staging.STAGING_EVENTS).where("status = 200").select("ts").collect()
    assert sorted(r["ts"] for r in good) == [1, 1541086622104]


def test_keys_are_found_at_any_depth(spark):
    deep = {"end": 1}
    for level in range(11, 0, -1):
        deep = {f"k{level}": deep}
    logs = spark.createDataFrame([(json.dumps(deep),)], "line string")
    songs = spark.createDataFrame([('{"a": [1, [{"b": {"c": [{"d": 1}, {"d": 2}]}}], {"b": 2}]}',), ('{"a": 1}',)], "body string")
    found = inventory.key_occurrences(inventory.parsed_objects(logs, songs))
    in_arrays = found.where("source = 'song'").groupBy("path").agg(F.count_distinct("oid")).collect()
    assert {tuple(r) for r in in_arrays} == {("a", 2), ("a.b", 1), ("a.b.c", 1), ("a.b.c.d", 1)}
    paths = {r["path"] for r in found.where("source = 'log'").collect()}
    assert len(paths) == 12 and max(paths, key=len).endswith("k11.end")


def test_keys_are_counted_without_comparing_object_ids(spark):
    logs = spark.createDataFrame([('{"a": [{"b": 1}, {"b": "x"}, {"b": 2}], "a.b": null}{"a": {"b": true}}',), ('{"a": 1}',)], "line string")
    songs = spark.createDataFrame([('{"year": 0}',)], "body string")
    found = inventory.source_key_inventory(logs, songs, ["$.a"])
    assert {tuple(r) for r in found.collect()} == {
        ("log", "a", 3, True, "array,number,object"),
        ("log", "a.b", 2, False, "boolean,null,number,string"),
        ("song", "year", 1, True, "number"),
    }
    grouped = re.findall(r"keys=\[([^\]]*)\]", planned(found))
    assert grouped and not any("oid" in keys for keys in grouped)


def test_reset_lasts_for_later_sessions(spark):
    root = new_run_dir(spark, "reset-test")
    first = Warehouse(spark, root, buckets=2)
    row = spark.createDataFrame([("s", "t", "a", 2000, 1.5)], "song_id string, title string, artist_id string, year short, duration double")
    first.run_step("run", "songs", lambda: {"songs": row.withColumn("duration", F.col("duration").cast("decimal(10,5)"))})
    assert Warehouse(spark, root, buckets=2).table("songs").count() == 1
    first.reset()
    assert Warehouse(spark, root, buckets=2).table("songs").count() == 0


def test_day_load_resumes_and_keeps_rejects(spark, small_dir, monkeypatch):
    lines = read_source(spark, small_dir, "log_lines").withColumn("log_file", F.concat(F.lit("file:/raw/logs/"), "log_file"))
    maps, songs = read_source(spark, small_dir, "field_maps"), read_source(spark, small_dir, "song_records")
    day = lines.select(F.regexp_extract("log_file", r"/(\d{4}-\d\d-\d\d)-", 1)).first()[0]
    wh = Warehouse(spark, new_run_dir(spark, "day-test"), buckets=2)
    build = maintenance.star.songplay_pairs
    monkeypatch.setattr(maintenance.star, "songplay_pairs", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        maintenance.incremental_day_load(wh, lines, maps, songs, day)
    monkeypatch.setattr(maintenance.star, "songplay_pairs", build)
    counts = {r[0]: r[1] for r in maintenance.incremental_day_load(wh, lines, maps, songs, day).collect()}
    assert counts["staging_events"] == wh.table("staging_events").count() > 0 and counts["time"] > 0
    with pytest.raises(maintenance.AlreadyLoaded):
        maintenance.incremental_day_load(wh, lines, maps, songs, day)


def test_sample_survives_a_repartition(spark, small_dir):
    events = read_source(spark, small_dir, "listen_events")
    one, other = (sample_plays_per_listener(e, k=3).collect() for e in (events, events.repartition(7)))
    assert sorted(one, key=str) == sorted(other, key=str) and one


def test_late_copies_start_no_stretch(spark):
    rows = [("1", "free", 1, 1), ("1", "paid", 1, 2), ("1", "free", 1, 3)]  # the last repeats the first
    events = spark.createDataFrame(rows, "user_id string, level string, ts long, received_at int")
    assert sorted(r["level"] for r in users_level_history(events).collect()) == ["free", "paid"]


def merged_after_dealing(plan):
    """Whether rows are dealt out before any are grouped, so that no task groups a whole file."""
    return -1 < plan.rfind("Aggregate") < plan.find("Exchange")


def test_events_are_dealt_out_before_copies_are_merged(spark, small_dir):
    events = read_source(spark, small_dir, "listen_events").limit(50)
    copies = events.where("length is null").withColumn("length", F.lit(0.0))
    late = copies.withColumns({"length": F.lit(-0.0), "received_at": F.col("received_at") + F.expr("interval 1 day")})
    once = reports.dedup_events(copies.unionAll(late))
    assert merged_after_dealing(planned(once))
    assert 0 < once.count() == reports.dedup_events(copies).count()
    assert once.agg(F.max("received_at")).first() == copies.agg(F.max("received_at")).first()


def test_level_history_deals_events_out_first(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(history, "with_previous", lambda df, *rest: plans.append(planned(df)) or with_previous(df, *rest))
    history.users_level_history(read_source(spark, small_dir, "listen_events"))
    assert [merged_after_dealing(plan) for plan in plans] == [True]


def test_lines_of_large_files_keep_their_numbers(spark):
    folder = new_run_dir(spark, "blocks").removeprefix("file:")
    os.makedirs(f"{folder}/a")
    texts = [f"line {i}" * (i % 7) for i in range(3000)]  # empty lines, too
    for name, end in (("a/x.json", "\n"), ("y.json", "")):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(texts) + end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = raw_files.read_log_lines(spark, folder)
        got = lines.orderBy("log_file", "line_no").collect()
        assert spark.read.text(f"{folder}/y.json").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r["line_no"], r["line"]) for r in got] == 2 * list(enumerate(texts, 1))
