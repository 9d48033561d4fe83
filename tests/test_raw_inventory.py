"""File inventory and preview on a few made-up files."""

from starmart.sources import raw_files


def test_list_source_files_sizes_prefix_and_limit(spark):
    lines = spark.createDataFrame(
        [("log-data/b.json", 1, "é"), ("log-data/b.json", 2, ""), ("log-data/a.json", 1, "xy")],
        "log_file string, line_no int, line string",
    )
    songs = spark.createDataFrame([("song-data/Z.json", "{}\n{}"), ("song-data/Y.json", "")], "path string, body string")
    got = {r.path: (r.n_bytes, r.n_lines) for r in raw_files.list_source_files(lines, songs).collect()}
    assert got == {
        "log-data/a.json": (3, 1),
        "log-data/b.json": (4, 2),
        "song-data/Z.json": (5, 2),
        "song-data/Y.json": (0, 0),
    }
    only_songs = raw_files.list_source_files(lines, songs, prefix="song-data/")
    assert {r.path for r in only_songs.collect()} == {"song-data/Y.json", "song-data/Z.json"}
    first_two = [r.path for r in raw_files.list_source_files(lines, songs, limit=2).collect()]
    assert first_two == ["log-data/a.json", "log-data/b.json"]


def test_sample_takes_last_log_and_sixth_song(spark):
    lines = spark.createDataFrame(
        [("log-data/1.json", 1, "a"), ("log-data/2.json", 1, "b"), ("log-data/2.json", 2, "   ")],
        "log_file string, line_no int, line string",
    )
    songs = spark.createDataFrame([(f"song-data/{i}.json", f"body{i}") for i in range(8)], "path string, body string")
    got = sorted(tuple(r) for r in raw_files.sample_source_records(lines, songs).collect())
    assert got == [("log-data/2.json", 1, "b"), ("log-data/2.json", 2, "   "), ("song-data/5.json", 1, "body5")]
    few = songs.where(songs.path.isin("song-data/0.json", "song-data/1.json", "song-data/2.json"))
    got_few = [tuple(r) for r in raw_files.sample_source_records(lines.where("false"), few).collect()]
    assert got_few == [("song-data/2.json", 1, "body2")]
