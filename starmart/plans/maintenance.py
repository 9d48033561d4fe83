"""Warehouse maintenance jobs: incremental loads, dimension merges and exports."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.conversions import to_numeric
from starmart.operators import star
from starmart.plans.warehouse import QUARANTINE, Warehouse, event_quarantine
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS, SONGS, ARTISTS
from starmart.sources import field_maps as fmaps
from starmart.sources import staging


DAY_TABLES = ["staging_events", "songplays", "users", "time"]


class AlreadyLoaded(RuntimeError):
    """The requested day was loaded before."""


def staged_catalogue(records: DataFrame) -> DataFrame:
    """Catalogue records in staging_songs types (year short, decimals rounded)."""
    return records.select(
        "song_id",
        F.col("num_songs").cast("short").alias("num_songs"),
        "title",
        "artist_name",
        to_numeric("artist_latitude").alias("artist_latitude"),
        F.col("year").cast("short").alias("year"),
        to_numeric("duration").alias("duration"),
        "artist_id",
        to_numeric("artist_longitude").alias("artist_longitude"),
        "artist_location",
    ).select(*STAGING_SONGS.names)


def staged_events(events: DataFrame) -> DataFrame:
    """Events as the lenient reader delivers them, in staging_events types."""
    return events.select(*[F.col(c.name).try_cast(c.dtype).alias(c.name) for c in STAGING_EVENTS.columns])


def named_for_day(log_file: Column, day: str) -> Column:
    """True for event log files of one UTC date (YYYY-MM-DD), in whatever folder they lie."""
    return log_file.rlike(rf"(^|/){re.escape(day)}-[^/]*$")


def incremental_day_load(
    wh: Warehouse, log_lines: DataFrame, field_maps: DataFrame, catalogue: DataFrame, day: str
) -> DataFrame:
    """Stage one day's log files and append that day's facts, users and time rows.

    Only files named for ``day`` are read, and parsed once.  Bad lines go to the
    quarantine.  The catalogue side comes from the catalogue records with staging
    conversions.  A day that stopped half way resumes after its last committed
    step; one that was loaded whole is refused.  Returns (table_name, rows_appended).
    """
    step = f"day:{day}"
    if all(wh.is_committed(step, f"{step}:{table}") for table in DAY_TABLES):
        raise AlreadyLoaded(f"events of {day} are already loaded")
    paths = fmaps.resolve_paths(field_maps, "events_v3")
    lines = log_lines.where(named_for_day(F.col("log_file"), day))
    staged = staging.stage_events(lines, paths).select("log_file", "line_no", "rec_no", *STAGING_EVENTS.names, "__fault")

    def stage():
        records = wh.scratch(staged, "day")
        return {"staging_events": staging.valid_rows(records, STAGING_EVENTS), QUARANTINE: event_quarantine(records, "events_v3")}

    r = wh.run_step(step, f"{step}:staging_events", stage)
    counts = [("staging_events", r.rows)]
    loads = wh.commits().where((F.col("run_id") == step) & (F.col("table_name") == "staging_events"))
    day_rows = wh.loaded("staging_events", [row["load_id"] for row in loads.collect()]).drop("load_id")
    cat = staged_catalogue(catalogue)
    builders = {
        "songplays": lambda: star.songplay_pairs(day_rows, cat),
        "users": lambda: star.build_users(day_rows),
        "time": lambda: star.build_time(day_rows),
    }
    for table, build in builders.items():
        r = wh.run_step(step, f"{step}:{table}", lambda b=build, t=table: {t: b()})
        counts.append((table, r.rows))
    return wh.spark.createDataFrame(counts, "table_name string, rows_appended bigint")


def _null_safe_anti(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    cond = None
    for c in candidates.columns:
        e = candidates[c].eqNullSafe(existing[c])
        cond = e if cond is None else cond & e
    return candidates.join(existing, cond, "left_anti")


def merge_catalogue_dimensions(wh: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Insert song and artist versions not already present (all columns equal, NULLs equal).

    Returns (table_name, action, row_count) for 'inserted' and
    'already_present', counting distinct candidate rows.
    """
    out = []
    for spec, build in ((SONGS, star.build_songs), (ARTISTS, star.build_artists)):
        candidates = build(catalogue).select(*spec.names)
        existing = wh.table(spec.name).distinct()
        new_rows = _null_safe_anti(candidates, existing)
        total = candidates.count()
        r = wh.run_step(uuid.uuid4().hex, f"merge:{spec.name}", lambda n=new_rows, s=spec: {s.name: n})
        out.append((spec.name, "inserted", r.rows))
        out.append((spec.name, "already_present", total - r.rows))
    return wh.spark.createDataFrame(out, "table_name string, action string, row_count bigint")


def export_star_partitioned(star_tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the five star tables as folders; fact and time partitioned by (year, month).

    Partitioned tables are written with dynamic partition overwrite, so a
    rewrite replaces exactly the partitions it produces.  Returns rows
    written per (table_name, year, month), NULL year and month for the
    unpartitioned tables.
    """
    parts = []
    for name, df in star_tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if name in ("songplays", "time"):
            (
                df.withColumn("year", F.year("start_time"))
                .withColumn("month", F.month("start_time"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("year", "month")
                .parquet(path)
            )
            back = df.sparkSession.read.parquet(path)
            parts.append(
                back.groupBy("year", "month")
                .agg(F.count(F.lit(1)).alias("rows_written"))
                .select(F.lit(name).alias("table_name"), F.col("year").cast("int"), F.col("month").cast("int"), "rows_written")
            )
        else:
            df.write.mode("overwrite").parquet(path)
            back = df.sparkSession.read.parquet(path)
            parts.append(
                back.agg(F.count(F.lit(1)).alias("rows_written")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(None).cast("int").alias("year"),
                    F.lit(None).cast("int").alias("month"),
                    "rows_written",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
