"""Published figures and shared copies."""

import datetime
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import daily_figures, sharing
from starmart.session import new_run_dir, read_source

from tests.helpers import bag, duck


def test_publications_match_sql(spark, small_dir):
    got = bag(jobs.publish_daily_figures(spark, small_dir).collect())
    assert got == bag(duck(small_dir, daily_figures.PUBLISHED_FIGURES_SQL))
    assert max(r[1] for r in got) > 0


def test_runs_go_on_after_the_last_one(spark, small_dir):
    events = read_source(spark, small_dir, "listen_events")
    at_once = bag(daily_figures.revisions(events).collect())
    root = new_run_dir(spark, "figures")
    earlier = None
    for until in (datetime.date(2018, 11, 9), datetime.date(2018, 11, 10), datetime.date(2018, 11, 30), None):
        # A run knows only what has arrived before it.
        arrived = events if until is None else events.where(F.col("received_at") < F.lit(until).cast("timestamp"))
        stored = bag(daily_figures.publish(arrived, root, until).collect())
        assert earlier is None or earlier <= stored
        earlier = stored
    assert stored == at_once
    assert bag(daily_figures.publish(events, root).collect()) == at_once


def test_unfinished_publications_do_not_count(spark, small_dir):
    events = read_source(spark, small_dir, "listen_events")
    root = new_run_dir(spark, "figures")
    # What a stopped writer leaves behind: files without the mark of a finished job.
    daily_figures.revisions(events).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/stopped")
    assert daily_figures.published(spark, root).count() == 0
    assert bag(daily_figures.publish(events, root).collect()) == bag(daily_figures.revisions(events).collect())


def test_rare_regions_and_tokens(spark):
    # Made-up listeners: three in CA, one of them twice, one in NV.
    places = [(1, "San Jose, CA"), (1, "Fresno,  CA "), (2, "Napa, CA"), (3, "A, B, CA"), (4, "Reno, NV"), (None, "Reno, NV"), (5, "Reno,"), (6, "CA"), (7, None)]
    facts = spark.createDataFrame(
        [(datetime.datetime(2018, 11, 1, 23, 59, 59), u, "free", "S", "A", p) for u, p in places],
        "start_time timestamp_ntz, user_id int, level string, song_id string, artist_id string, location string",
    )
    secret = b"made up for this test"
    got = bag((r["listener"], r["region"]) for r in sharing.anonymised_plays(facts, 3, secret).collect())
    token = {u: u and hmac.new(secret, str(u).encode(), hashlib.sha256).hexdigest() for u, _ in places}
    assert got == bag((token[u], "CA" if p and p.strip().endswith(" CA") else None) for u, p in places)
    fresh = {r["listener"] for r in sharing.anonymised_plays(facts, 3).collect()}
    assert len(fresh) == 8 and not fresh & (set(token.values()) - {None})
    with pytest.raises(ValueError, match="secret"):
        sharing.keyed_token(F.lit(1), b"short")
