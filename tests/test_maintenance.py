"""Incremental day loads, dimension merges and the partitioned export."""

import pytest

from starmart import jobs
from starmart.plans.warehouse import Warehouse
from starmart.session import read_source
from starmart.sources import field_maps


@pytest.fixture(scope="module")
def sources(spark, small_dir):
    return (
        read_source(spark, small_dir, "log_lines"),
        read_source(spark, small_dir, "field_maps"),
        read_source(spark, small_dir, "song_records"),
    )


def test_partitioned_export_round_trip(spark, small_dir):
    report = jobs.export_star_partitioned(spark, small_dir).collect()
    fact_rows = sum(r.rows_written for r in report if r.table_name == "songplays")
    assert fact_rows == jobs.star_frames(spark, small_dir)["songplays"].count()
    assert {r.table_name for r in report if r.year is None} == {"users", "songs", "artists"}
    assert all(r.year is not None and 1 <= r.month <= 12 for r in report if r.table_name in ("songplays", "time"))
