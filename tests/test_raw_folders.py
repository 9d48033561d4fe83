"""The whole job on folders of raw files: nested JSON-lines logs, one JSON file
per song and a mapping file.  Reuses the made-up golden records."""

import json
import os

from starmart.plans import warehouse
from starmart.session import new_run_dir, work_root
from starmart.sources import raw_files

from tests.test_golden_star import GOLDEN_EVENTS, GOLDEN_MAP, GOLDEN_SONGS


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_folders_round_trip(spark):
    base = local(new_run_dir(spark, "raw"))
    assert local(work_root(spark)) in base
    logs = f"{base}/log-data"
    write(f"{logs}/2018/12/2018-12-30-events.json", "\n".join(json.dumps(e) for e in GOLDEN_EVENTS[:4]) + "\n")
    write(f"{logs}/2019/01/2019-01-05-events.json", "\n".join(json.dumps(e) for e in GOLDEN_EVENTS[4:]) + "\n\n")
    for i, rec in enumerate(GOLDEN_SONGS):
        write(f"{base}/song-data/A/{i % 2}/{i}/TR{i}.json", json.dumps(rec))
    write(f"{base}/maps/golden.json", json.dumps({"jsonpaths": GOLDEN_MAP}))

    maps = raw_files.read_field_maps(spark, f"{base}/maps")
    assert [r.json_path for r in maps.orderBy("position").collect()] == GOLDEN_MAP
    lines = raw_files.read_log_lines(spark, logs)
    assert lines.count() == 8  # seven records and one blank line
    counts = warehouse.run_etl_from_locations(
        spark, f"{base}/warehouse", logs, f"{base}/maps", f"{base}/song-data", map_name="golden"
    )
    got = {r.table_name: r.row_count for r in counts.collect()}
    assert got == {"staging_events": 7, "staging_songs": 5, "songplays": 6, "users": 4, "songs": 4, "artists": 4, "time": 6}
