"""Every query with an SQL statement of its result is compared with DuckDB on the
smallest data set (multiset equality of rows)."""

import pytest

from starmart import jobs
from starmart.operators import history
from starmart.plans import catalogue_reports as cr
from starmart.plans import reports as r
from starmart.sources import field_maps, raw_files

from tests.helpers import bag, duck


CASES = {
    "field_map_check": (jobs.field_map_check, field_maps.FIELD_MAP_CHECK_SQL),
    "list_source_files": (jobs.list_source_files, raw_files.LIST_SOURCE_FILES_SQL),
    "sample_source_records": (jobs.sample_source_records, raw_files.SAMPLE_SOURCE_RECORDS_SQL),
    "plays_per_day": (jobs.plays_per_day, r.PLAYS_PER_DAY_SQL),
    "plays_by_weekday_hour": (jobs.plays_by_weekday_hour, r.PLAYS_BY_WEEKDAY_HOUR_SQL),
    "top_tracks": (jobs.top_tracks, r.TOP_TRACKS_SQL),
    "page_counts_daily": (jobs.page_counts_daily, r.PAGE_COUNTS_DAILY_SQL),
    "listening_time_by_level": (jobs.listening_time_by_level, r.LISTENING_TIME_BY_LEVEL_SQL),
    "session_summary": (jobs.session_summary, r.SESSION_SUMMARY_SQL),
    "user_activity_summary": (jobs.user_activity_summary, r.USER_ACTIVITY_SUMMARY_SQL),
    "retention_cohorts": (jobs.retention_cohorts, r.RETENTION_COHORTS_SQL),
    "session_funnel": (jobs.session_funnel, r.SESSION_FUNNEL_SQL),
    "ad_load_by_level": (jobs.ad_load_by_level, r.AD_LOAD_BY_LEVEL_SQL),
    "dedup_events": (jobs.dedup_events, r.DEDUP_EVENTS_SQL),
    "users_with_level_changes": (jobs.users_with_level_changes, r.USERS_WITH_LEVEL_CHANGES_SQL),
    "catalogue_match_rate": (jobs.catalogue_match_rate, cr.CATALOGUE_MATCH_RATE_SQL),
    "unmatched_tracks": (jobs.unmatched_tracks, cr.UNMATCHED_TRACKS_SQL),
    "near_miss_matches": (jobs.near_miss_matches, cr.NEAR_MISS_MATCHES_SQL),
    "fuzzy_songplays": (jobs.fuzzy_songplays, cr.FUZZY_SONGPLAYS_SQL),
    "artist_versions": (jobs.artist_versions, cr.ARTIST_VERSIONS_SQL),
    "duplicate_catalogue_records": (jobs.duplicate_catalogue_records, cr.DUPLICATE_CATALOGUE_RECORDS_SQL),
    "title_collisions": (jobs.title_collisions, cr.TITLE_COLLISIONS_SQL),
    "merge_users_current": (jobs.merge_users_current, history.MERGE_USERS_CURRENT_SQL),
    "users_level_history": (jobs.users_level_history, history.USERS_LEVEL_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, small_dir, name):
    job, sql = CASES[name]
    got = bag(job(spark, small_dir).collect())
    assert got == bag(duck(small_dir, sql))
