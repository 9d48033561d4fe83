"""Approximate and sampled jobs stay within their stated error against exact answers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import sketches
from starmart.session import read_source


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def events(spark, mid_dir):
    return read_source(spark, mid_dir, "listen_events").cache()


def test_daily_listeners_estimate(spark, events):
    est = {r.day: r.listeners_est for r in sketches.approx_daily_listeners(events).collect()}
    exact = {
        r.day: r.n
        for r in events.where("user_id <> ''").groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"))
        .agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert est[day] == n
        assert abs(est[day] - n) <= 0.08 * n


def test_distinct_tracks_per_user_estimate(events):
    est = {r.user_id: (r.plays, r.tracks_est) for r in sketches.approx_distinct_tracks_per_user(events).collect()}
    plays = events.where("page = 'NextSong' AND user_id <> ''")
    exact = {r.user_id: (r.p, r.t) for r in plays.groupBy("user_id").agg(F.count("*").alias("p"), F.count_distinct("artist", "song").alias("t")).collect()}
    assert est.keys() == exact.keys()
    for u, (p, t) in exact.items():
        assert est[u][0] == p
        assert abs(est[u][1] - t) <= max(2, 0.05 * t)


def test_session_quantiles_within_rank_error(events):
    got = sketches.approx_session_quantiles(events).collect()
    sessions = events.groupBy("session_id").agg(
        F.count("*").alias("events"), F.bool_or(F.col("level") == "paid").alias("paid")
    ).toPandas()
    for r in got:
        sub = sessions if r.level_group == "all" else sessions[sessions.paid == (r.level_group == "paid")]
        vals = np.sort(sub["events"].to_numpy())
        lo = vals[max(0, int(np.floor((r.q - 0.01) * len(vals))) - 1)]
        hi = vals[min(len(vals) - 1, int(np.ceil((r.q + 0.01) * len(vals))))]
        assert lo <= r.events_q <= hi


def test_heavy_tracks_bounds(events):
    got = {(r.artist, r.song): r.plays_est for r in sketches.approx_heavy_tracks(events).collect()}
    counts = events.where("page = 'NextSong'").groupBy("artist", "song").count().toPandas()
    n = counts["count"].sum()
    for _, row in counts.iterrows():
        key = (row["artist"], row["song"])
        if row["count"] > 0.01 * n:
            assert key in got and abs(got[key] - row["count"]) <= 0.001 * n
        if row["count"] < 0.005 * n:
            assert key not in got


def test_sample_per_listener_is_exact_size_and_repeatable(spark, events):
    a = sketches.sample_plays_per_listener(events, k=5, seed=3)
    b = sketches.sample_plays_per_listener(events, k=5, seed=3)
    per_user = {r.user_id: r.c for r in a.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    plays = {r.user_id: r.c for r in events.where("page = 'NextSong' AND user_id <> ''").groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    assert per_user == {u: min(5, n) for u, n in plays.items()}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.subtract(events.select(*sketches.SAMPLE_COLUMNS)).count() == 0


def test_sampled_hourly_plays_scale(events):
    rows = sketches.sampled_hourly_plays(events).collect()
    assert all(r.plays_est == r.sampled * 10 for r in rows)
    total = sum(r.sampled for r in rows)
    plays = events.where("page = 'NextSong'").count()
    assert 0.07 * plays < total < 0.13 * plays


def test_track_reach_estimate(spark, mid_dir):
    fact = jobs.star_frames(spark, mid_dir)["songplays"]
    est = {r.song_id: (r.plays, r.listeners_est) for r in sketches.approx_track_reach(fact).collect()}
    exact = {r.song_id: (r.p, r.u) for r in fact.groupBy("song_id").agg(F.count("*").alias("p"), F.count_distinct("user_id").alias("u")).collect()}
    assert est.keys() == exact.keys()
    for s, (p, u) in exact.items():
        assert est[s][0] == p and abs(est[s][1] - u) <= max(2, 0.05 * u)
