"""Graph and model jobs: PageRank against a brute-force power iteration on
made-up plays, and model outputs against their stated shape and quality."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import churn, transitions


def brute_rank(rows, d=0.85):
    # rows: (session, start_time, artist)
    by_session = defaultdict(lambda: defaultdict(list))
    for s, t, a in rows:
        by_session[s][t].append(a)
    nodes = sorted({a for _, _, a in rows})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for times in by_session.values():
        ts = sorted(times)
        for t1, t2 in zip(ts, ts[1:]):
            for a in times[t1]:
                for b in times[t2]:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                contrib += r[a] * w[a] / out[a]
        r = (1 - d) / n + d * (contrib + dangling / n)
    return {a: (r[idx[a]], int(out[idx[a]])) for a in nodes}


def test_pagerank_matches_power_iteration(spark):
    # made-up sessions: repeated times, a self edge, a dangling artist and a one-play session
    t0 = datetime(2018, 11, 1)
    rows = [
        (1, t0, "A"), (1, t0 + timedelta(seconds=1), "B"), (1, t0 + timedelta(seconds=1), "B"),
        (1, t0 + timedelta(seconds=2), "C"), (1, t0 + timedelta(seconds=3), "C"),
        (2, t0, "B"), (2, t0 + timedelta(seconds=5), "A"), (2, t0 + timedelta(seconds=5), "D"),
        (3, t0, "E"),
    ]
    fact = spark.createDataFrame(rows, "session_id int, start_time timestamp_ntz, artist_id string")
    got = {r.artist_id: (r.rank, r.out_weight) for r in transitions.artist_transition_rank(fact).collect()}
    exp = brute_rank(rows)
    assert got.keys() == exp.keys()
    for a, (rank, out) in exp.items():
        assert got[a][1] == out
        assert abs(got[a][0] - rank) < 1e-7
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_artist_rank_reads_the_fact_once(spark):
    read = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda session: (read.add(1), session)[1], "long").asNondeterministic()
    plays = spark.range(60).selectExpr("id % 3 as session_id", "timestamp_seconds(id) as start_time", "concat('a', id % 7) as artist_id")
    ranks = transitions.artist_transition_rank(plays.withColumn("session_id", counted("session_id")))
    assert ranks.count() == 7 and read.value == 60


def test_churn_scores_rank_held_out_listeners(spark, mid_dir):
    scored = jobs.churn_prediction(spark, mid_dir).cache()
    users = jobs.user_activity_summary(spark, mid_dir).count()
    assert scored.count() == users
    assert scored.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    held = scored.where("held_out").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(held)
    assert auc >= 0.75


def test_features_leave_out_the_outcome(spark, small_dir):
    cols = churn.listener_features(jobs._events(spark, small_dir)).columns
    assert not any("cancel" in c for c in cols if c != "label")


def test_segments_one_per_listener(spark, mid_dir):
    seg = jobs.listener_segments(spark, mid_dir)
    assert seg.count() == seg.select("user_id").distinct().count()
    assert seg.select("segment").distinct().count() >= 2
