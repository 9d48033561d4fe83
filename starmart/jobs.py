"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables (``<data_dir>/<table>.parquet``) and returns its result DataFrame.

These are the entry points a scheduler calls; they read the sources and
delegate all work to the operators and plans of the package.
"""

from __future__ import annotations

import logging
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import churn, history, models, sketches, star, transitions
from starmart.plans import catalogue_reports, changes, daily_figures, listener_reports, maintenance, payouts, play_patterns, reports, sharing
from starmart.plans import star_queries, stored_answers
from starmart.plans import warehouse as wh_mod
from starmart.session import new_run_dir, read_source
from starmart.sources import field_maps as fmaps
from starmart.sources import inventory, raw_files, staging

def _events(spark, data_dir):
    return read_source(spark, data_dir, "listen_events")


def _catalogue(spark, data_dir):
    return read_source(spark, data_dir, "song_records")


def star_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Lazy star tables built from the raw events and catalogue records."""
    ev, cat = _events(spark, data_dir), _catalogue(spark, data_dir)
    return {
        "songplays": star.songplay_pairs(ev, cat),
        "users": star.build_users(ev),
        "songs": star.build_songs(cat),
        "artists": star.build_artists(cat),
        "time": star.build_time(ev),
    }


def loyal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_frames(spark, data_dir)
    return star_queries.loyal_users(s["songplays"], s["users"])


def top_listening_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_frames(spark, data_dir)
    return star_queries.top_listening_slots(s["songplays"], s["users"], s["songs"])


def hour_title_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_frames(spark, data_dir)
    return star_queries.hour_title_cube(s["songplays"], s["songs"])


def hour_title_cube_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_frames(spark, data_dir)
    return star_queries.hour_title_cube_single_pass(s["songplays"], s["songs"])


# ---------------------------------------------------------------------------- sources and loads


def _log_lines(spark, data_dir):
    return read_source(spark, data_dir, "log_lines")


def _field_maps(spark, data_dir):
    return read_source(spark, data_dir, "field_maps")


def _song_files(spark, data_dir):
    return read_source(spark, data_dir, "song_files")


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> wh_mod.Warehouse:
    """An empty warehouse in a fresh folder below the shared work root."""
    return wh_mod.Warehouse(spark, new_run_dir(spark, label))


def field_map_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return fmaps.field_map_check(_field_maps(spark, data_dir))


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_files.list_source_files(_log_lines(spark, data_dir), _song_files(spark, data_dir))


def sample_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_files.sample_source_records(_log_lines(spark, data_dir), _song_files(spark, data_dir))


def event_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the event loader cannot stage, as written to the quarantine."""
    wh = new_warehouse(spark)
    wh_mod.load_staging_events(wh, _log_lines(spark, data_dir), _field_maps(spark, data_dir))
    return wh.quarantine().where(F.col("target") == "staging_events").drop("target")


def song_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue files the loader cannot stage, as written to the quarantine."""
    wh = new_warehouse(spark)
    wh_mod.load_staging_songs(wh, _song_files(spark, data_dir))
    return wh.quarantine().where(F.col("target") == "staging_songs").drop("target")


def staging_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = fmaps.resolve_paths(_field_maps(spark, data_dir), "events_v3")
    return staging.staging_violation_counts(_log_lines(spark, data_dir), paths, _song_files(spark, data_dir))


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all event lines (map events_v3); returns the staged rows."""
    wh = new_warehouse(spark)
    wh_mod.load_staging_events(wh, _log_lines(spark, data_dir), _field_maps(spark, data_dir))
    return wh.table("staging_events")


def load_staging_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing event load; returns the rows it appended.

    When any record is bad the load is refused: the error is reported on the
    driver log and the returned table is empty.
    """
    wh = new_warehouse(spark)
    try:
        wh_mod.load_staging_events(wh, _log_lines(spark, data_dir), _field_maps(spark, data_dir), strict=True)
    except wh_mod.LoadRejected as err:
        logging.getLogger(__name__).warning("strict event load refused: %s", err)
    return wh.table("staging_events")


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    wh_mod.load_staging_songs(wh, _song_files(spark, data_dir))
    return wh.table("staging_songs")


# ---------------------------------------------------------------------------- star builds


def _populated(spark, data_dir, only: str | None = None):
    wh = new_warehouse(spark)
    counts = wh_mod.populate_star(
        wh, events=lambda: _events(spark, data_dir), catalogue=lambda: _catalogue(spark, data_dir), only=only
    )
    return wh, counts


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fact to a new warehouse (bucketed by song_id, sorted by start_time) and read it back."""
    wh, _ = _populated(spark, data_dir, "songplays")
    return wh.table("songplays")


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _populated(spark, data_dir, "users")
    return wh.table("users")


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _populated(spark, data_dir, "songs")
    return wh.table("songs")


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _populated(spark, data_dir, "artists")
    return wh.table("artists")


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _populated(spark, data_dir, "time")
    return wh.table("time")


def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all five star tables from the raw events and catalogue; rows written per table."""
    _, counts = _populated(spark, data_dir)
    return counts


# ---------------------------------------------------------------------------- whole job


def _run(spark, data_dir, wh, run_id=None, before_commit=None):
    return wh_mod.run_etl(
        wh,
        _log_lines(spark, data_dir),
        _field_maps(spark, data_dir),
        _song_files(spark, data_dir),
        run_id=run_id,
        before_commit=before_commit,
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines and files to staging to star on an empty warehouse; final row counts."""
    return _run(spark, data_dir, new_warehouse(spark))


def rerun_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job twice without a reset: append semantics, row counts after the second run."""
    wh = new_warehouse(spark)
    _run(spark, data_dir, wh)
    return _run(spark, data_dir, wh)


class _Stop(RuntimeError):
    pass


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery drill: stop the job inside a step, then start it again.

    The first attempt stops after the ``songs`` step has written its rows
    but before it commits; the restart with the same run id skips the four
    committed steps, redoes ``songs`` and runs the rest.  Final counts equal
    one uninterrupted run.
    """
    wh = new_warehouse(spark)
    run_id = uuid.uuid4().hex

    def stop_inside_songs(step):
        if step == "songs":
            raise _Stop("stopped before the songs commit")

    try:
        _run(spark, data_dir, wh, run_id, stop_inside_songs)
    except _Stop:
        pass
    return _run(spark, data_dir, wh, run_id)


# ---------------------------------------------------------------------------- changes to a filled warehouse


def compact_warehouse(spark: SparkSession, data_dir: str, target_bytes: int = changes.TARGET_BYTES) -> DataFrame:
    """Merge the small files that two runs of the whole job left; rows and files per table."""
    wh = new_warehouse(spark)
    _run(spark, data_dir, wh)
    _run(spark, data_dir, wh)
    return changes.compact(wh, target_bytes)


def erase_listeners(spark: SparkSession, data_dir: str, listeners: DataFrame | None = None) -> DataFrame:
    """Erase listeners (default: all who cancelled) from a warehouse filled from the events."""
    wh, events = new_warehouse(spark), _events(spark, data_dir)
    wh.run_step("fill", "staging_events", lambda: {"staging_events": maintenance.staged_events(events)})
    for table in ("songplays", "users", "time"):
        wh_mod.populate_star(wh, catalogue=lambda: _catalogue(spark, data_dir), only=table)
    if listeners is None:
        listeners = events.where(F.col("page") == "Cancellation Confirmation").select("user_id")
    return changes.erase_listeners(wh, listeners)


def incremental_catalogue_load(spark: SparkSession, data_dir: str, first_new_path: str = "song-data/8") -> DataFrame:
    """Load all events and the catalogue files below a path, then deliver the other files."""
    wh, files = new_warehouse(spark), _song_files(spark, data_dir)
    lines, maps = _log_lines(spark, data_dir), _field_maps(spark, data_dir)
    wh_mod.run_etl(wh, lines, maps, files.where(F.col("path") < first_new_path))
    return changes.load_catalogue_delivery(wh, files.where(F.col("path") >= first_new_path), maps)


def sync_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job, then bring the warehouse in line with the current catalogue records."""
    wh = new_warehouse(spark)
    _run(spark, data_dir, wh)
    return changes.sync_catalogue(wh, _catalogue(spark, data_dir))


def undo_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job twice and take the second run back; rows per table at each point."""
    wh = new_warehouse(spark)
    counts = [_run(spark, data_dir, wh), _run(spark, data_dir, wh)]
    later = wh_mod.Warehouse(spark, wh.base, wh.buckets)
    changes.take_back(later, changes.last_run(later))
    first, second, after = [
        {r["table_name"]: r["row_count"] for r in c.collect()} for c in (*counts, later.row_counts())
    ]
    return spark.createDataFrame(
        [(t, first[t], second[t], after[t]) for t in first],
        "table_name string, rows_first bigint, rows_second bigint, rows_after bigint",
    )


def retry_quarantine(spark: SparkSession, data_dir: str, old_map: str = "events_v1_flat", new_map: str = "events_v3") -> DataFrame:
    """Load all lines through an outdated field map, then try the quarantined ones with the current map."""
    wh, lines, maps = new_warehouse(spark), _log_lines(spark, data_dir), _field_maps(spark, data_dir)
    wh_mod.load_staging_events(wh, lines, maps, old_map)
    return changes.retry_quarantine(wh, lines, maps, new_map)


def populate_star_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the star from the raw events and catalogue under its column rules; what was built, bad and written."""
    return wh_mod.populate_star_strict(new_warehouse(spark), _events(spark, data_dir), _catalogue(spark, data_dir))


def stored_star_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three star questions asked of the tables that two runs without a reset leave."""
    wh = new_warehouse(spark)
    _run(spark, data_dir, wh)
    _run(spark, data_dir, wh)
    return stored_answers.stored_star_answers(wh)


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh: empty a filled warehouse, open it anew and run the whole job again."""
    wh = new_warehouse(spark)
    before = _run(spark, data_dir, wh)
    before = {r["table_name"]: r["row_count"] for r in before.collect()}
    wh.reset()
    opened = wh_mod.Warehouse(spark, wh.base, wh.buckets)
    emptied = {r["table_name"]: r["row_count"] for r in opened.row_counts().collect()}
    after = {r["table_name"]: r["row_count"] for r in _run(spark, data_dir, opened).collect()}
    return spark.createDataFrame(
        [(t, before[t], emptied[t], after[t]) for t in before],
        "table_name string, rows_before bigint, rows_after_reset bigint, rows_after_load bigint",
    )


# ---------------------------------------------------------------------------- event reports


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return listener_reports.peak_concurrent_plays(_events(spark, data_dir))


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return payouts.artist_payout_shares(_events(spark, data_dir), _catalogue(spark, data_dir))


def session_funnel_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return listener_reports.session_funnel_ordered(_events(spark, data_dir), read_source(spark, data_dir, "web_events"))


def listener_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return listener_reports.listener_survival_curve(_events(spark, data_dir))


def plays_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_per_day(_events(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_weekday_hour(_events(spark, data_dir))


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_tracks(_events(spark, data_dir))


def page_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.page_counts_daily(_events(spark, data_dir))


def listening_time_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.listening_time_by_level(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_summary(_events(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_activity_summary(_events(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_funnel(_events(spark, data_dir))


def ad_load_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ad_load_by_level(_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_cohorts(_events(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events, written to a clean event table and read back."""
    out = new_run_dir(spark, "clean-events")
    reports.dedup_events(_events(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def users_with_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.users_with_level_changes(_events(spark, data_dir))


# ---------------------------------------------------------------------------- catalogue reports


def catalogue_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.catalogue_match_rate(_events(spark, data_dir), _catalogue(spark, data_dir))


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.unmatched_tracks(_events(spark, data_dir), _catalogue(spark, data_dir))


def near_miss_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.near_miss_matches(_events(spark, data_dir), _catalogue(spark, data_dir))


def fuzzy_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.fuzzy_songplays(_events(spark, data_dir), _catalogue(spark, data_dir))


def artist_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.artist_versions(_catalogue(spark, data_dir))


def duplicate_catalogue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.duplicate_catalogue_records(_catalogue(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.title_collisions(_catalogue(spark, data_dir))


def canonical_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.canonical_songs(_catalogue(spark, data_dir), _events(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.top_artists(star_frames(spark, data_dir)["songplays"])


def weekly_song_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_reports.weekly_song_trend(star_frames(spark, data_dir)["songplays"])


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_frames(spark, data_dir)
    stored = new_run_dir(spark, "checked-fact")  # every check reads the same fact
    star.build_songplays(_events(spark, data_dir), _catalogue(spark, data_dir)).write.parquet(stored)
    fact = spark.read.parquet(stored)
    return catalogue_reports.star_integrity_report(fact, s["users"], s["songs"], s["artists"], s["time"])


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return play_patterns.track_skip_rates(_events(spark, data_dir))


def artificial_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return play_patterns.artificial_streams(_events(spark, data_dir))


def publish_daily_figures(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Make all runs that are due; ``root`` names the stored table to go on with, by default a new one."""
    return daily_figures.publish(_events(spark, data_dir), root or new_run_dir(spark, "daily-figures"))


def share_plays_anonymised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact, and write the copy for analysts to a folder of its own."""
    stored = new_run_dir(spark, "songplays")
    star_frames(spark, data_dir)["songplays"].write.parquet(stored)
    return sharing.share_plays(spark.read.parquet(stored), new_run_dir(spark, "shared-plays"))


# ---------------------------------------------------------------------------- approximate and sampled


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_listeners(_events(spark, data_dir))


def approx_track_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_track_reach(star_frames(spark, data_dir)["songplays"])


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_session_quantiles(_events(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_tracks(_events(spark, data_dir))


def approx_listen_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_listen_length_quantiles(_events(spark, data_dir))


def approx_distinct_tracks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_tracks_per_user(_events(spark, data_dir))


def sampled_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sampled_hourly_plays(_events(spark, data_dir))


def sample_plays_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sample_plays_per_listener(_events(spark, data_dir))


def approx_hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_hot_key_report(_events(spark, data_dir), _catalogue(spark, data_dir))


# ---------------------------------------------------------------------------- listener state


def merge_users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-users table by merging the events month by month of arrival.

    Each merged state is written to the shared work folder before the next
    month is merged, so the table survives executor loss and the plan stays
    short.
    """
    events = _events(spark, data_dir)
    months = [
        r["m"]
        for r in events.select(F.date_trunc("month", "received_at").alias("m")).distinct().orderBy("m").collect()
    ]
    root = new_run_dir(spark, "users-current")
    current = None
    for i, m in enumerate(months):
        after = (m.replace(day=1) + timedelta(days=32)).replace(day=1)
        batch = events.where((F.col("received_at") >= F.lit(m)) & (F.col("received_at") < F.lit(after)))
        merged = history.merge_users_current(current, batch)
        path = f"{root}/v{i:04d}"
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        current = history.latest_user_rows(events)
    return current.select(*history.CURRENT_USER_COLUMNS)


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level history written to a history table in the work folder and read back."""
    path = new_run_dir(spark, "users-level-history")
    history.users_level_history(_events(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------- raw JSON profiles


def source_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = fmaps.resolve_paths(_field_maps(spark, data_dir), "events_v3")
    return inventory.source_key_inventory(_log_lines(spark, data_dir), _song_files(spark, data_dir), paths)


def user_id_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.user_id_forms(_log_lines(spark, data_dir))


# ---------------------------------------------------------------------------- maintenance


def incremental_day_load(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Load one day (default: the first day with log files) into a new warehouse."""
    lines = _log_lines(spark, data_dir)
    if day is None:
        first = lines.agg(F.min("log_file").alias("f")).first()["f"]
        day = first.split("/")[-1][:10]
    wh = new_warehouse(spark)
    return maintenance.incremental_day_load(wh, lines, _field_maps(spark, data_dir), _catalogue(spark, data_dir), day)


def merge_catalogue_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.merge_catalogue_dimensions(new_warehouse(spark), _catalogue(spark, data_dir))


def export_star_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, cat = _events(spark, data_dir), _catalogue(spark, data_dir)
    tables = {
        "songplays": star.build_songplays(ev, cat),
        "users": star.build_users(ev),
        "songs": star.build_songs(cat),
        "artists": star.build_artists(cat),
        "time": star.build_time(ev),
    }
    return maintenance.export_star_partitioned(tables, new_run_dir(spark, "star-export"))


# ---------------------------------------------------------------------------- sequences and graphs


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.next_track_transitions(_events(spark, data_dir))


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.artist_transition_rank(star_frames(spark, data_dir)["songplays"])


# ---------------------------------------------------------------------------- models


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_prediction(_events(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.listener_segments(_events(spark, data_dir))


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.upgrade_propensity(_events(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.song_recommendations(star_frames(spark, data_dir)["songplays"])
