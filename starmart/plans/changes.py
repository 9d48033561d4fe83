"""Changes to a filled warehouse: late deliveries, replaced days, erased listeners, merged files.

Every job here is one atomic step of ``Warehouse.run_step``.  It writes new load
partitions and names the partitions they replace; one commit switches all tables.
Readers see each table wholly before or wholly after the change, and a job that
stops at any point is simply started again.

Only loads that hold an affected row are written anew.  Dimension rows are judged by
what the builders would give: a row goes when no staged event or record supports it
any more, and it is added when no equal row is there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.operators import star
from starmart.operators.identity import with_identity
from starmart.operators.skew import broadcast_limit, measured_bytes, replicate_if_small, shuffled
from starmart.plans.warehouse import (
    LOADED_FILES,
    PART,
    QUARANTINE,
    StepResult,
    Warehouse,
    event_quarantine,
    song_quarantine,
)
from starmart.session import new_run_dir
from starmart.schemas import ALL_TABLES, BY_NAME, STAGING_EVENTS, STAGING_SONGS
from starmart.sources import field_maps as fmaps
from starmart.sources import staging

TARGET_BYTES = 128 * 1024 * 1024
FULL_SHARE = 0.8  # merged files are planned at this share of the target at least, so none is small again


def matching(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``others``, NULLs equal."""
    keys = others.toDF(*[f"__{c}" for c in others.columns])
    return rows.join(keys, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in others.columns], how)


def _part(load_id: Column) -> Column:
    """The source part a load partition is named for, null without one."""
    return F.when(load_id.contains("@"), F.substring_index(load_id, "@", -1))


def _rewrite(
    wh: Warehouse, table: str, gone: DataFrame, replaced: dict[str, list[str]], as_stored: set[str] | None = None
) -> dict[str, DataFrame]:
    """The loads of ``table`` that hold a row equal to ``gone`` in its columns, without these rows.

    Where ``gone`` is small enough to be copied to every task, the rows of a bucketed table stay in the order of
    its files and need no shuffle; the table is then added to ``as_stored``.
    """
    if as_stored is not None and BY_NAME[table].bucket_by and measured_bytes(gone) <= broadcast_limit(wh.spark):
        gone = F.broadcast(gone)
        as_stored.add(table)
    touched = matching(wh.loaded(table), gone, "left_semi").select("load_id").distinct()
    replaced[table] = replaced.get(table, []) + [r["load_id"] for r in touched.collect()]
    if not replaced[table]:
        return {}
    kept = matching(wh.loaded(table, replaced[table]), gone, "left_anti")
    return {table: kept.withColumn(PART, _part(F.col("load_id"))).drop("load_id")}


def _table_rows(wh: Warehouse, tables) -> dict[str, int]:
    return {t: sum(wh.loads(t).values()) for t in tables}


# ------------------------------------------------------------------ deliveries in any order


def load_delivery(
    wh: Warehouse,
    log_lines: DataFrame,
    field_maps: DataFrame,
    song_files: DataFrame,
    map_name: str = "events_v3",
    run_id: str | None = None,
    step: str = "delivery",
    before_commit: Callable[[str], None] | None = None,
) -> StepResult:
    """Bring all seven tables up to date with newly arrived log lines and catalogue files.

    Either may be empty, and a song may arrive before or after its plays: new events
    are paired with the whole catalogue, earlier events with the new records only.
    Bad lines and files go to the quarantine.  After all deliveries the tables hold the
    rows of one load of everything, ``songplay_id`` aside.
    """
    paths = fmaps.resolve_paths(field_maps, map_name)

    def outputs():
        events = staging.stage_events(log_lines, paths).select("log_file", "line_no", "rec_no", *STAGING_EVENTS.names, "__fault")
        records = staging.stage_songs(song_files).select("path", "rec_no", *STAGING_SONGS.names, "__fault")
        events, records = wh.scratch(events, "staging_events"), wh.scratch(records, "staging_songs")
        new_events, new_songs = staging.valid_rows(events, STAGING_EVENTS), staging.valid_rows(records, STAGING_SONGS)
        out = {QUARANTINE: event_quarantine(events, map_name).unionByName(song_quarantine(records))}
        facts = []
        if not new_events.isEmpty():
            out["staging_events"] = new_events
            facts.append(star.songplay_pairs(new_events, wh.table("staging_songs").unionByName(new_songs)))
            out["users"] = matching(star.build_users(new_events), wh.table("users"), "left_anti")
            out["time"] = star.build_time(new_events).join(wh.table("time"), "start_time", "left_anti")
        if not new_songs.isEmpty():
            out["staging_songs"] = new_songs
            facts.append(star.songplay_pairs(wh.table("staging_events"), new_songs))
            out["songs"] = matching(star.build_songs(new_songs), wh.table("songs"), "left_anti")
            out["artists"] = matching(star.build_artists(new_songs), wh.table("artists"), "left_anti")
        if facts:
            out["songplays"] = facts[0] if len(facts) == 1 else facts[0].unionByName(facts[1])
        # Kept apart from the records: a file without a valid record counts as loaded, too.
        out[LOADED_FILES] = song_files.select(F.lit("staging_songs").alias("target"), F.col("path").alias("source"))
        return out

    return wh.run_step(run_id or uuid.uuid4().hex, step, outputs, before_commit)


def load_catalogue_delivery(wh: Warehouse, song_files: DataFrame, field_maps: DataFrame) -> DataFrame:
    """Load catalogue files that arrive after their plays; files loaded before are passed over.

    Returns (table_name, rows_before, rows_added) for the catalogue, its dimensions and the fact.
    """
    tables = ("staging_songs", "songs", "artists", "songplays")
    before = _table_rows(wh, tables)
    loaded = wh.table(LOADED_FILES).where(F.col("target") == "staging_songs").select(F.col("source").alias("path"))
    no_lines = wh.spark.createDataFrame([], "log_file string, line_no int, line string")
    added = load_delivery(wh, no_lines, field_maps, song_files.join(loaded, "path", "left_anti"), step="catalogue").counts
    return wh.spark.createDataFrame(
        [(t, before[t], added.get(t, 0)) for t in tables], "table_name string, rows_before bigint, rows_added bigint"
    )


# ------------------------------------------------------------------ days of log files


def log_date(log_file: Column) -> Column:
    """The date in a log file's name (``.../2018-11-03-events-w004.json``), null without one."""
    return F.regexp_extract(log_file, r"(\d{4}-\d\d-\d\d)[^/]*$", 1).try_cast("date")


def load_log_days(
    wh: Warehouse,
    log_lines: DataFrame,
    field_maps: DataFrame,
    catalogue: DataFrame,
    dates: list[str] | None = None,
    map_name: str = "events_v3",
    before_commit: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load log files by the date in their name; a date that was loaded before is replaced.

    ``dates`` defaults to all dates of ``log_lines``; files without a date are left out.
    Staged rows, facts and rejects are stored in one partition per date, so replacing a
    date reads and writes nothing of the others.  ``users`` and ``time`` lose the rows that
    only replaced events supported and gain those that are new.

    Returns (log_date, staged_before, staged_after, facts_before, facts_after).
    """
    spark = wh.spark
    lines = log_lines.withColumn(PART, log_date(F.col("log_file")).cast("string")).where(F.col(PART).isNotNull())
    if dates is None:
        dates = sorted(r[PART] for r in lines.select(PART).distinct().collect())
    paths = fmaps.resolve_paths(field_maps, map_name)
    by_date = ("staging_events", QUARANTINE, "songplays")

    def loads_of(table: str) -> dict[str, int]:
        return {load: n for load, n in wh.loads(table).items() if load.rsplit("@", 1)[-1] in dates and "@" in load}

    def rows_by_date(table: str) -> dict[str, int]:
        rows = dict.fromkeys(dates, 0)
        for load, n in loads_of(table).items():
            rows[load.rsplit("@", 1)[-1]] += n
        return rows

    before = {t: rows_by_date(t) for t in ("staging_events", "songplays")}
    replaced = {t: list(loads_of(t)) for t in by_date}

    def outputs():
        staged = staging.stage_events(lines.where(F.col(PART).isin(dates)), paths)
        staged = wh.scratch(staged.select("log_file", "line_no", "rec_no", *STAGING_EVENTS.names, "__fault"), "days")
        part = log_date(F.col("log_file")).cast("string").alias(PART)
        rows = staged.where(F.col("__fault").isNull()).select(*STAGING_EVENTS.names, part)
        rejects = event_quarantine(staged, map_name).withColumn(PART, log_date(F.col("source")).cast("string"))
        out = {
            "staging_events": rows.hint("rebalance", F.col(PART)),
            QUARANTINE: rejects,
            "songplays": star.songplay_pairs(rows, catalogue, keep=[PART]),
        }
        old = wh.loaded("staging_events", replaced["staging_events"])
        others = wh.loaded("staging_events", set(wh.loads("staging_events")) - set(replaced["staging_events"]))
        for table, build in (("users", star.build_users), ("time", star.build_time)):
            key = BY_NAME[table].names if table == "users" else ["start_time"]
            fresh = build(rows)
            added = matching(fresh, wh.table(table).select(*key), "left_anti")
            if replaced["staging_events"]:
                gone = wh.scratch(matching(build(old).select(*key), fresh.select(*key), "left_anti"), "gone")
                needed = matching(build(others).select(*key), gone, "left_semi")
                kept = _rewrite(wh, table, wh.scratch(matching(gone, needed, "left_anti"), "unsupported"), replaced)
                added = added.unionByName(kept[table].drop(PART)) if kept else added
            out[table] = added
        return out

    wh.run_step(uuid.uuid4().hex, "log_days", outputs, before_commit, replaced)
    after = {t: rows_by_date(t) for t in ("staging_events", "songplays")}
    report = [(d, *(state[t][d] for t in ("staging_events", "songplays") for state in (before, after))) for d in dates]
    columns = "log_date string, staged_before bigint, staged_after bigint, facts_before bigint, facts_after bigint"
    return spark.createDataFrame(report, columns).withColumn("log_date", F.col("log_date").cast("date"))


# ------------------------------------------------------------------ erased listeners


def erase_listeners(wh: Warehouse, listeners: DataFrame, before_commit: Callable[[str], None] | None = None) -> DataFrame:
    """Erase all rows of ``listeners (user_id)`` from the staged events and the star.

    Ids are compared as integers; events without a listener stay.  A ``time`` row stays if a
    remaining event has its millisecond, and remaining facts keep their ids.  The files
    that held erased rows are deleted as far as this process wrote them;
    ``wh.remove_unused()`` lists those of earlier sessions.  The quarantine names lines of
    the source files and holds no listener data.

    Returns (table_name, rows_removed, rows_left).
    """
    tables = ("staging_events", "songplays", "users", "time")
    before = _table_rows(wh, tables)
    replaced: dict[str, list[str]] = {}
    as_stored: set[str] = set()

    def outputs():
        chosen = listeners.select(F.col("user_id").try_cast("int").alias("user_id")).where(F.col("user_id").isNotNull())
        chosen = wh.scratch(chosen.distinct(), "erased")
        events = wh.table("staging_events").select(epoch_ms_to_timestamp("ts").alias("start_time"), "user_id")
        marked = events.join(replicate_if_small(chosen.withColumn("erased", F.lit(True))), "user_id", "left")
        needed = marked.groupBy("start_time").agg(F.count_if(F.col("erased").isNull()).alias("others"))
        unused = wh.scratch(needed.where("start_time is not null and others = 0").select("start_time"), "unused-times")
        out = _rewrite(wh, "time", unused, replaced)
        for table in ("staging_events", "songplays", "users"):
            out |= _rewrite(wh, table, chosen, replaced, as_stored)
        return out

    wh.run_step(uuid.uuid4().hex, "erase", outputs, before_commit, replaced, as_stored)
    wh.remove_unused()
    after = _table_rows(wh, tables)
    return wh.spark.createDataFrame(
        [(t, before[t] - after[t], after[t]) for t in tables], "table_name string, rows_removed bigint, rows_left bigint"
    )


# ------------------------------------------------------------------ a corrected catalogue


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that are not held equally often, with ``n_old`` and ``n_new``."""
    counts = [F.sum(c).alias(c) for c in ("n_old", "n_new")]
    rows = old.withColumns({"n_old": F.lit(1), "n_new": F.lit(0)}).unionByName(new.withColumns({"n_old": F.lit(0), "n_new": F.lit(1)}))
    return rows.groupBy(*new.columns).agg(*counts).where("n_old != n_new")


def _copies(rows: DataFrame, n: str) -> DataFrame:
    """Every row as often as the expression ``n`` says."""
    return rows.withColumn("__copy", F.explode(F.expr(f"array_repeat(0, int({n}))"))).drop("__copy", "n_old", "n_new")


def _fact_differences(wh: Warehouse, changed: DataFrame) -> DataFrame:
    """Facts that a changed catalogue row gave or now gives, by how often they are held too many or too few times.

    Only events that match a changed row are paired; the other facts are the same before and after.
    """
    events = wh.table("staging_events")
    old, new = (star.songplay_pairs(events, _copies(changed, n)) for n in ("n_old", "n_new"))
    return _differences(old, new)


def sync_catalogue(wh: Warehouse, records: DataFrame, before_commit: Callable[[str], None] | None = None) -> DataFrame:
    """Bring staging and star in line with ``records``, the whole current catalogue.

    Records are converted and checked as catalogue files are; bad ones go to the
    quarantine, once, and count as absent.  Rows that are equal before and after stay as
    they are, and such facts keep their ids.  All tables change at once.

    Returns (table_name, rows_before, rows_removed, rows_added, rows_after).
    """
    tables = ("staging_songs", "songs", "artists", "songplays")
    before = _table_rows(wh, tables)
    replaced: dict[str, list[str]] = {}
    changes: dict[str, tuple[int, int]] = {}

    def outputs():
        named = F.concat(F.lit("song_records/"), F.col("song_id")).alias("path")
        staged = staging.stage_songs(records.select(named, F.to_json(F.struct(*STAGING_SONGS.names)).alias("body")))
        staged = wh.scratch(staged.select("path", "rec_no", *STAGING_SONGS.names, "__fault"), "catalogue")
        valid = staging.valid_rows(staged, STAGING_SONGS)
        wanted = {"staging_songs": valid, "songs": star.build_songs(valid), "artists": star.build_artists(valid)}
        rejects = song_quarantine(staged)
        keys = ["target", "source", "location", "reason", "column_name"]
        out = {QUARANTINE: matching(rejects, wh.table(QUARANTINE).select(*keys), "left_anti")}
        differences = {t: wh.scratch(_differences(wh.table(t), rows), f"{t}-changes") for t, rows in wanted.items()}
        differences["songplays"] = wh.scratch(_fact_differences(wh, differences["staging_songs"]), "fact-changes")
        for table, rows in differences.items():
            removed, added = (F.coalesce(F.sum(F.greatest(F.lit(0), F.expr(e))), F.lit(0)) for e in ("n_old - n_new", "n_new - n_old"))
            changes[table] = tuple(rows.agg(removed, added).first())
            if changes[table] == (0, 0):
                continue
            if table != "songplays":
                gone, new = rows.where("n_old > 0").drop("n_old", "n_new"), _copies(rows, "n_new")
            else:
                facts = rows.drop("n_old", "n_new").columns
                same = Window.partitionBy(*facts).orderBy("songplay_id")
                surplus = rows.where("n_old > n_new").select(*[F.col(c).alias(f"__{c}") for c in facts], (F.col("n_old") - F.col("n_new")).alias("surplus"))
                held = wh.table(table).join(surplus, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in facts])
                gone = held.withColumn("place", F.row_number().over(same)).where("place <= surplus").select("songplay_id")
                gone = wh.scratch(gone, "surplus-facts")
                new = wh.scratch(with_identity(_copies(rows, "n_new - n_old"), "songplay_id", wh.next_key(table)), "new-facts")
            kept = _rewrite(wh, table, gone, replaced)
            out[table] = kept[table].unionByName(new, allowMissingColumns=True) if kept else new
        return out

    wh.run_step(uuid.uuid4().hex, "catalogue_sync", outputs, before_commit, replaced)
    wh.remove_unused()
    after = _table_rows(wh, tables)
    return wh.spark.createDataFrame(
        [(t, before[t], *changes[t], after[t]) for t in tables],
        "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint",
    )


# ------------------------------------------------------------------ runs taken back


def last_run(wh: Warehouse) -> str | None:
    """The run that committed last and still has rows that readers see."""
    seen = {load for table in (*BY_NAME, QUARANTINE, LOADED_FILES) for load in wh.loads(table)}
    runs = wh.commits().where(~F.coalesce("removed", F.lit(False))).orderBy(F.desc("committed_at"))
    return next((r["run_id"] for r in runs.select("run_id", "load_id").collect() if r["load_id"] in seen), None)


def take_back(wh: Warehouse, run_id: str) -> None:
    """Undo a run that only appended: its rows leave all tables and the quarantine at once.

    Taking a run back twice changes nothing more.  A run that replaced rows of others
    can't be taken back.
    """
    rows = wh.commits().where(F.col("run_id") == run_id).select("table_name", "load_id", "removed").collect()
    if any(r["removed"] for r in rows):
        raise ValueError(f"run {run_id} replaced rows of earlier loads")
    seen = {table: wh.loads(table) for table in {r["table_name"] for r in rows}}
    loads = {t: [r["load_id"] for r in rows if r["table_name"] == t and r["load_id"] in seen[t]] for t in seen}
    if any(loads.values()):
        wh.commit(f"undo:{run_id}", "undo", {}, loads)


# ------------------------------------------------------------------ quarantined lines


def retry_quarantine(wh: Warehouse, log_lines: DataFrame, field_maps: DataFrame, map_name: str) -> DataFrame:
    """Stage quarantined log lines again through another field map.

    Only the lines named in the quarantine are read.  Records that an earlier map staged
    already are told by trying that map again, so a line with good and bad records gives
    each record once.  Lines without a bad record leave the quarantine; the others get their new
    reason.  A map that a line was tried with before is not tried again.

    Returns (log_file, lines_quarantined, records_recovered, lines_left).
    """
    spark = wh.spark
    kept = ["log_file", "line_no"]
    bad = wh.loaded(QUARANTINE).where(F.col("target") == "staging_events")
    again = bad.where(~F.array_contains("tried_maps", map_name)).select(
        F.col("source").alias("log_file"), F.col("location").cast(log_lines.schema["line_no"].dataType).alias("line_no"), "tried_maps"
    )
    maps = [r["m"] for r in again.select(F.explode("tried_maps").alias("m")).distinct().collect()]
    touched = [r["load_id"] for r in bad.select("load_id").distinct().collect()]
    quarantined = bad.groupBy(F.col("source").alias("log_file")).agg(F.count("*").alias("lines_quarantined"))
    report = new_run_dir(spark, "retry-report")

    def outputs():
        lines = wh.scratch(log_lines.join(shuffled(again), kept), "lines")

        def staged(name):
            records = staging.stage_events(lines, fmaps.resolve_paths(field_maps, name))
            return wh.scratch(records.select(*kept, "rec_no", *STAGING_EVENTS.names, "__fault"), "retry")

        now = staged(map_name)
        good = now.where(F.col("__fault").isNull())
        for name in maps:
            tried = lines.where(F.array_contains("tried_maps", name)).select(*kept)
            before = staged(name).where(F.col("__fault").isNull()).join(shuffled(tried), kept, "left_semi")
            good = good.join(shuffled(before.select(*kept, "rec_no")), [*kept, "rec_no"], "left_anti")
        good = wh.scratch(good, "recovered")
        tries = again.select(F.col("log_file").alias("source"), F.col("line_no").cast("string").alias("location"), F.col("tried_maps").alias("earlier"))
        still = event_quarantine(now, map_name).join(shuffled(tries), ["source", "location"])
        still = still.withColumn("tried_maps", F.array_union("earlier", "tried_maps")).drop("earlier")
        others = wh.loaded(QUARANTINE, touched).where((F.col("target") != "staging_events") | F.array_contains("tried_maps", map_name))
        left = wh.scratch(still.unionByName(others.drop("load_id")), "quarantine")
        recovered = good.groupBy("log_file").agg(F.count("*").alias("records_recovered"))
        lines_left = left.where("target = 'staging_events'").groupBy(F.col("source").alias("log_file")).agg(F.count("*").alias("lines_left"))
        counts = quarantined.join(recovered, "log_file", "left").join(lines_left, "log_file", "left")
        counts.na.fill(0).write.parquet(report)
        return {"staging_events": good.select(*STAGING_EVENTS.names), QUARANTINE: left}

    wh.run_step(uuid.uuid4().hex, "retry", outputs, replaces={QUARANTINE: touched})
    return spark.read.parquet(report)


# ------------------------------------------------------------------ merged files


def data_files(wh: Warehouse, table: str) -> DataFrame:
    """(load_id, part, bucket, path, bytes) of every file that belongs to a table."""
    meta = F.col("_metadata")
    files = wh.loaded(table).select("load_id", meta["file_path"].alias("path"), meta["file_size"].alias("bytes")).distinct()
    bucket = F.regexp_extract("path", r"_(\d+)\.c\d+[^/]*$", 1).try_cast("int")
    return files.select("load_id", _part(F.col("load_id")).alias("part"), bucket.alias("bucket"), "path", "bytes")


def _merged(wh: Warehouse, table: str, loads: list[str], files: DataFrame, target_bytes: int) -> DataFrame:
    """Rows of ``loads``, arranged so that each task writes one file of about the target size."""
    spec = BY_NAME[table]
    rows = wh.loaded(table, loads).withColumn(PART, _part(F.col("load_id")))
    wanted = F.greatest(F.lit(1), F.floor(F.sum("bytes") / (FULL_SHARE * target_bytes))).cast("int")
    cells = files.where(F.col("load_id").isin(loads)).groupBy("part", "bucket").agg(wanted.alias("n_files"))
    total = cells.agg(F.sum("n_files")).first()[0]
    if spec.sort_by and not spec.bucket_by:
        return rows.drop("load_id").repartitionByRange(total, spec.sort_by).sortWithinPartitions(PART, spec.sort_by)
    order = Window.orderBy("part", "bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumn("first", F.sum("n_files").over(order) - F.col("n_files"))
    bucket = F.pmod(F.hash(spec.bucket_by), F.lit(wh.buckets)) if spec.bucket_by else F.lit(None).cast("int")
    rows = rows.drop("load_id").withColumn("__bucket", bucket)
    placed = rows.join(F.broadcast(cells), rows[PART].eqNullSafe(cells["part"]) & rows["__bucket"].eqNullSafe(cells["bucket"]))
    file_no = F.col("first") + F.pmod(F.xxhash64(*spec.names), F.col("n_files"))
    return placed.withColumn("__file", file_no.cast("int")).repartitionById(total, "__file").select(*spec.names, PART)


def compact(wh: Warehouse, target_bytes: int = TARGET_BYTES, before_commit: Callable[[str], None] | None = None) -> DataFrame:
    """Merge small files; every table keeps exactly its rows, ids and layout.

    A file is small below half of ``target_bytes``.  Where a bucket (or a source date, or a table
    without either) has more than one, the loads with small files are written anew and replaced
    in one commit per table; large loads are left alone.  Replaced files that this process wrote are
    deleted at the end.

    Returns (table_name, row_count, files_before, files_after).
    """
    report = []
    for table in (spec.name for spec in ALL_TABLES):
        files = wh.scratch(data_files(wh, table), "files")
        before = after = files.count()
        small = files.where(F.col("bytes") < target_bytes / 2)
        crowded = small.groupBy("part", "bucket").count().where("count > 1").drop("count")
        loads = [r["load_id"] for r in matching(small, crowded, "left_semi").select("load_id").distinct().collect()]
        if loads:
            load_id = f"merged-{uuid.uuid4().hex[:12]}"
            written = wh.write_load(table, _merged(wh, table, loads, files, target_bytes), load_id, arranged=True)
            if before_commit is not None:
                before_commit(table)
            wh.commit(load_id, "compact", {table: written}, {table: loads})
            after = data_files(wh, table).count()
        wh.drop_scratch()
        report.append((table, sum(wh.loads(table).values()), before, after))
    wh.remove_unused()
    return wh.spark.createDataFrame(report, "table_name string, row_count bigint, files_before bigint, files_after bigint")
