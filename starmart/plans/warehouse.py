"""The warehouse: catalog tables, atomic append steps and the ETL pipeline.

Layout.  Every table is a Parquet catalog table under one root folder,
partitioned by ``load_id``: each append step writes a fresh partition.
``songplays`` and ``songs`` are also bucketed by ``song_id`` (equal bucket
counts, so their join needs no exchange) and every table is sorted on its
sort column.

Atomic steps.  A step writes its partitions first and then appends one file to
the ``etl_commits`` log, with a row per written partition and a row per
partition it replaces.  Readers only see partitions that the log added and
did not remove (a partition filter, so pruning skips the rest), so all tables
of a step switch at once.  A step interrupted before its commit leaves an
invisible partition and is simply redone under a new ``load_id``; a committed
step is skipped when the same run is started again.

Loads append: running the job twice without a reset doubles staging and the
dimensions and appends four times the facts.  Jobs that change or remove rows
write the affected partitions anew and replace them (see ``changes``).  Files
no longer in use go with ``remove_unused``.

Parts.  A frame with a ``load_part`` column is written to one partition per
value, named ``<load>@<part>``, so that the rows of one source date can later be
found and replaced without reading the others.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.operators.identity import with_identity
from starmart.schemas import ALL_TABLES, BY_NAME, STAGING_EVENTS, STAGING_SONGS, TableSpec
from starmart.sources import field_maps as fmaps
from starmart.sources import staging

COMMITS = "etl_commits"
QUARANTINE = "staging_rejects"
LOADED_FILES = "loaded_files"
BUCKETS_CONF = "starmart.warehouse.buckets"
HOUSEKEEPING = {
    QUARANTINE: "target STRING, source STRING, location STRING, reason STRING, column_name STRING, tried_maps ARRAY<STRING>",
    LOADED_FILES: "target STRING, source STRING",
}
STEPS = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")


class LoadRejected(RuntimeError):
    """An all-or-nothing load found bad records and appended nothing."""


def _sql_type(dt) -> str:
    return dt.simpleString()


@dataclass
class StepResult:
    step: str
    counts: dict[str, int]  # rows written per table, the step's main table first
    skipped: bool

    @property
    def rows(self) -> int:
        return next(iter(self.counts.values()), 0)


PART = "load_part"
_WRITTEN_HERE: set[str] = set()  # load partitions and scratch folders that this process wrote

GENERATIONS, GENERATION_SCHEMA = "_generations", "number int, folder string"


class Warehouse:
    """Star-schema warehouse rooted at a shared folder.

    ``root`` must be reachable by every executor (a distributed file system
    or object store path); a new run of a job takes a new root or reuses one
    on purpose to append.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.base = root.rstrip("/")
        self.root = self._current_root()
        self.db = "starmart_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        if buckets is None:
            buckets = int(spark.conf.get(BUCKETS_CONF, spark.conf.get("spark.sql.shuffle.partitions")))
        self.buckets = buckets
        self._step_folders: list[str] = []
        self._step_sees: dict[str, dict[str, int]] | None = None
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db} LOCATION '{self.root}'")
        self._create_tables(if_not_exists=True)

    def _exists(self, folder: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _generation(self) -> tuple[int, str | None]:
        """Number and folder of the latest reset, or (0, None) before the first."""
        if not self._exists(f"{self.base}/{GENERATIONS}"):
            return 0, None
        stored = self.spark.read.schema(GENERATION_SCHEMA).parquet(f"{self.base}/{GENERATIONS}")
        latest = stored.orderBy(F.desc("number"), "folder").first()
        return (latest["number"], latest["folder"]) if latest else (0, None)

    def _current_root(self) -> str:
        folder = self._generation()[1]
        return f"{self.base}/{folder}" if folder else self.base

    # ------------------------------------------------------------------ DDL

    def _ddl(self, spec: TableSpec, if_not_exists: bool) -> str:
        cols = ", ".join(f"`{c.name}` {_sql_type(c.dtype)}" for c in spec.columns)
        layout = ""
        if spec.bucket_by:
            layout = f" CLUSTERED BY (`{spec.bucket_by}`) SORTED BY (`{spec.sort_by}`) INTO {self.buckets} BUCKETS"
        ine = "IF NOT EXISTS " if if_not_exists else ""
        return (
            f"CREATE TABLE {ine}{self.name(spec.name)} ({cols}, load_id STRING) USING parquet "
            f"PARTITIONED BY (load_id){layout} LOCATION '{self.root}/{spec.name}'"
        )

    def _create_tables(self, if_not_exists: bool) -> None:
        stored = self._exists(f"{self.root}/{COMMITS}")
        for spec in ALL_TABLES:
            self.spark.sql(self._ddl(spec, if_not_exists))
            if stored:
                self._recover(spec.name)
        ine = "IF NOT EXISTS " if if_not_exists else ""
        for table, columns in HOUSEKEEPING.items():
            self.spark.sql(
                f"CREATE TABLE {ine}{self.name(table)} ({columns}, load_id STRING) USING parquet "
                f"PARTITIONED BY (load_id) LOCATION '{self.root}/{table}'"
            )
            if stored:
                self._recover(table)
        self.spark.sql(
            f"CREATE TABLE {ine}{self.name(COMMITS)} (run_id STRING, step STRING, table_name STRING, "
            f"load_id STRING, rows BIGINT, removed BOOLEAN, last_key BIGINT, committed_at TIMESTAMP) USING parquet LOCATION '{self.root}/{COMMITS}'"
        )

    def _recover(self, table: str) -> None:
        """Register partitions already on disk (a warehouse opened by a new session)."""
        try:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        except Exception as err:
            if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
                raise

    def name(self, table: str) -> str:
        return f"{self.db}.`{table}`"

    def reset(self) -> None:
        """Drop the seven tables and create them empty again.

        Tables move to a new generation folder, whose name is stored below the
        warehouse root, so every later session opens the emptied warehouse.
        Nothing on disk is deleted.
        """
        for spec in ALL_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")
        for table in HOUSEKEEPING:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(COMMITS)}")
        number, name = self._generation()[0] + 1, f"gen-{uuid.uuid4().hex[:8]}"
        entry = self.spark.createDataFrame([(number, name)], GENERATION_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.base}/{GENERATIONS}")
        self.root = f"{self.base}/{name}"
        self.db = "starmart_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db} LOCATION '{self.root}'")
        self._create_tables(if_not_exists=False)

    # ------------------------------------------------------------------ reads

    def commits(self) -> DataFrame:
        return self.spark.table(self.name(COMMITS))

    def _visible(self) -> dict[str, dict[str, int]]:
        """Rows of every load partition that readers see, by table and ``load_id``."""
        rows = (
            self.commits().groupBy("table_name", "load_id")
            .agg(F.max("rows").alias("rows"), F.max(F.coalesce("removed", F.lit(False))).alias("removed"))
            .where(~F.col("removed")).collect()
        )
        seen: dict[str, dict[str, int]] = {}
        for r in rows:
            seen.setdefault(r["table_name"], {})[r["load_id"]] = r["rows"]
        return seen

    def loads(self, table: str) -> dict[str, int]:
        """Rows of a table's visible load partitions; within a step, those seen when it began."""
        seen = self._visible() if self._step_sees is None else self._step_sees
        return dict(seen.get(table, {}))

    def loaded(self, table: str, loads=None) -> DataFrame:
        """Visible rows with their ``load_id``, of all loads or the given ones."""
        chosen = list(self.loads(table) if loads is None else loads)
        return self.spark.table(self.name(table)).where(F.col("load_id").isin(chosen))

    def table(self, name: str) -> DataFrame:
        """Visible rows of a table (declared columns only)."""
        return self.loaded(name).drop("load_id")

    def quarantine(self) -> DataFrame:
        """Bad lines and files: target table, source, location, first reason and column at fault."""
        return self.table(QUARANTINE).drop("tried_maps")

    def row_counts(self, tables=STEPS) -> DataFrame:
        """(table_name, row_count) of visible rows, one aggregate per table."""
        parts = [self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------------------ writes

    def is_committed(self, run_id: str, step: str) -> bool:
        return not self.commits().where((F.col("run_id") == run_id) & (F.col("step") == step)).isEmpty()

    def _laid_out(self, df: DataFrame, spec: TableSpec | None) -> DataFrame:
        """Rows arranged as their table stores them, in few files.

        Bucketed tables get one partition per bucket; adaptive execution splits those
        that grow large, such as the bucket of a track with many plays.
        """
        if spec and spec.bucket_by:
            return df.hint("rebalance", self.buckets, F.col(spec.bucket_by))
        if spec and spec.sort_by:
            return df.repartitionByRange(spec.sort_by).sortWithinPartitions(spec.sort_by)
        return df

    def next_key(self, table: str) -> int:
        """First free identity value; each commit notes the last one it used."""
        last = self.commits().where(F.col("table_name") == table).agg(F.max("last_key")).first()[0]
        return 0 if last is None else last + 1

    def write_load(self, table: str, df: DataFrame, load_id: str, arranged: bool = False) -> dict[str, int]:
        """Write rows to new partitions that no reader sees yet; rows by ``load_id``.

        A missing identity column is numbered after the last shuffle, so that a task
        that runs again gives its rows the same numbers.
        """
        spec = BY_NAME.get(table)
        parted = PART in df.columns
        out = df if arranged else self._laid_out(df, spec)
        if spec and spec.identity and spec.identity not in df.columns:
            out = with_identity(out, spec.identity, self.next_key(table))
        stored = [c for c in self.spark.table(self.name(table)).columns if c != "load_id"]
        named = F.concat(F.lit(f"{load_id}@"), F.col(PART)) if parted else F.lit(None)
        load = F.coalesce(named, F.lit(load_id))
        _WRITTEN_HERE.add(f"{self.root}/{table}/{load_id}")
        out.select(*stored, load.alias("load_id")).write.insertInto(self.name(table))
        # Row counts of the new partitions come from their Parquet footers.
        new = self.spark.table(self.name(table)).where(F.col("load_id").startswith(load_id))
        counts = {r["load_id"]: r["count"] for r in new.groupBy("load_id").count().collect()}
        return counts or {load_id: 0}

    def scratch(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to a fresh folder of this warehouse and read it back.

        Loads stage their parsed records here, so the validity check, the
        valid rows and the rejects all read the parsed columns instead of
        parsing the raw text again.  The folder goes when the step ends.
        """
        path = f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"
        _WRITTEN_HERE.add(path)
        self._step_folders.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _delete(self, path: str) -> None:
        """Delete a folder that this process wrote."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def drop_scratch(self) -> None:
        """Delete the scratch folders of the steps since the last call."""
        while self._step_folders:
            path = self._step_folders.pop()
            self._delete(path)
            _WRITTEN_HERE.discard(path)

    def remove_unused(self) -> list[str]:
        """Delete load partitions that no reader sees any more: replaced, taken back or left by a stopped step.

        Only partitions that this process wrote are deleted.  Returns the folders
        that earlier sessions left, for the operator to remove.  Call it when no
        load is running and no query reads an older state.
        """
        left = []
        for table in [*(t.name for t in ALL_TABLES), *HOUSEKEEPING]:
            seen = self.loads(table)
            for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect():
                load_id = r["partition"].split("=", 1)[1]
                if load_id in seen:
                    continue
                path = f"{self.root}/{table}/{r['partition']}"
                if f"{self.root}/{table}/{load_id.split('@')[0]}" not in _WRITTEN_HERE:
                    left.append(path)
                    continue
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION (load_id = '{load_id}')")
                self._delete(path)
        return left

    def run_step(
        self,
        run_id: str,
        step: str,
        outputs: Callable[[], dict[str, DataFrame]],
        before_commit: Callable[[str], None] | None = None,
        replaces: dict[str, list[str]] | None = None,
        as_stored: set[str] | None = None,
    ) -> StepResult:
        """Write a step's outputs to fresh partitions and commit them together.

        Skips the step when ``run_id`` already committed it.  ``outputs`` may
        raise to refuse the step before anything is written;
        ``before_commit`` is a hook called between the writes and the commit.
        ``replaces`` names loads, by table, that the same commit takes away, and
        ``as_stored`` tables whose rows are arranged already; a function may still
        add to both while ``outputs`` runs.
        """
        done = self.commits().where((F.col("run_id") == run_id) & (F.col("step") == step))
        if earlier := done.groupBy("table_name").agg(F.sum(F.when(F.coalesce("removed", F.lit(False)), 0).otherwise(F.col("rows"))).alias("rows")).collect():
            counts = {r["table_name"]: r["rows"] for r in earlier}
            main = step.split(":")[-1]
            return StepResult(step, {t: counts[t] for t in sorted(counts, key=lambda t: t != main)}, True)
        load_id = f"{step.replace(':', '-')}-{uuid.uuid4().hex[:12]}"
        self._step_sees = self._visible()
        try:
            written = {table: self.write_load(table, df, load_id, table in (as_stored or ())) for table, df in outputs().items()}
            if before_commit is not None:
                before_commit(step)
            self.commit(run_id, step, written, replaces or {})
        finally:
            self._step_sees = None
            self.drop_scratch()
        return StepResult(step, {t: sum(loads.values()) for t, loads in written.items()}, False)

    def _last_key(self, table: str, load_id: str) -> int | None:
        key = BY_NAME[table].identity if table in BY_NAME else None
        return self.loaded(table, [load_id]).agg(F.max(key)).first()[0] if key else None

    def commit(self, run_id: str, step: str, written: dict[str, dict[str, int]], replaced: dict[str, list[str]]) -> None:
        """Show the written loads to readers and hide the replaced ones, at once."""
        log = [(run_id, step, t, load, n, False, self._last_key(t, load)) for t, loads in written.items() for load, n in loads.items()]
        log += [(run_id, step, t, load, 0, True, None) for t, loads in replaced.items() for load in loads]
        rows = self.spark.createDataFrame(
            log, "run_id string, step string, table_name string, load_id string, rows bigint, removed boolean, last_key bigint"
        ).withColumn("committed_at", F.current_timestamp())
        # One file, so that everything in it becomes visible together.
        rows.coalesce(1).write.insertInto(self.name(COMMITS))


# ---------------------------------------------------------------------- pipeline steps


def _staged_columns(staged: DataFrame, keep: list[str], spec) -> DataFrame:
    return staged.select(*keep, "rec_no", *spec.names, "__fault")


def event_quarantine(records: DataFrame, map_name: str) -> DataFrame:
    """Quarantine rows of staged event records; the map tells a later retry which records were good already."""
    maps = F.array(F.lit(map_name)).alias("tried_maps")
    return staging.event_rejects(records).select(F.lit("staging_events").alias("target"), "*", maps)


def song_quarantine(records: DataFrame) -> DataFrame:
    no_map = F.lit(None).cast("array<string>").alias("tried_maps")
    return staging.song_rejects(records).select(F.lit("staging_songs").alias("target"), "*", no_map)


def load_staging_events(
    wh: Warehouse,
    log_lines: DataFrame,
    field_maps: DataFrame,
    map_name: str = "events_v3",
    run_id: str | None = None,
    strict: bool = False,
    before_commit=None,
) -> StepResult:
    """Stage event log lines through a field map (validated before any scan).

    The lines are parsed once into a scratch table of staged records.
    Lenient: valid records go to ``staging_events``, bad lines to the
    quarantine.  Strict: any bad record raises ``LoadRejected`` before
    anything is written to the staging table.
    """
    paths = fmaps.resolve_paths(field_maps, map_name)
    staged = _staged_columns(staging.stage_events(log_lines, paths), ["log_file", "line_no"], STAGING_EVENTS)

    def outputs():
        records = wh.scratch(staged, "staging_events")
        if strict:
            bad = records.where(F.col("__fault").isNotNull()).count()
            if bad:
                raise LoadRejected(f"{bad} event records are invalid; nothing was appended")
        out = {"staging_events": staging.valid_rows(records, STAGING_EVENTS)}
        if not strict:
            out[QUARANTINE] = event_quarantine(records, map_name)
        return out

    return wh.run_step(run_id or uuid.uuid4().hex, "staging_events", outputs, before_commit)


def load_staging_songs(wh: Warehouse, song_files: DataFrame, run_id: str | None = None, before_commit=None) -> StepResult:
    """Stage catalogue files by key name; bad files go to the quarantine."""
    staged = _staged_columns(staging.stage_songs(song_files), ["path"], STAGING_SONGS)

    def outputs():
        records = wh.scratch(staged, "staging_songs")
        return {
            "staging_songs": staging.valid_rows(records, STAGING_SONGS),
            QUARANTINE: song_quarantine(records),
            LOADED_FILES: song_files.select(F.lit("staging_songs").alias("target"), F.col("path").alias("source")),
        }

    return wh.run_step(run_id or uuid.uuid4().hex, "staging_songs", outputs, before_commit)


def populate_star(
    wh: Warehouse,
    run_id: str | None = None,
    before_commit=None,
    events: Callable[[], DataFrame] | None = None,
    catalogue: Callable[[], DataFrame] | None = None,
    only: str | None = None,
) -> DataFrame:
    """The five inserts; returns (table_name, rows_written).

    By default each insert reads all committed staging rows; ``events`` and
    ``catalogue`` may supply other sources (raw listen events and catalogue
    records).  ``only`` runs a single insert.  The results do not depend on
    the order of the inserts.
    """
    run_id = run_id or uuid.uuid4().hex

    def ev():
        return events() if events else wh.table("staging_events")

    def so():
        return catalogue() if catalogue else wh.table("staging_songs")

    def songplays():
        return star.songplay_pairs(ev(), so())

    builders = {
        "songplays": songplays,
        "users": lambda: star.build_users(ev()),
        "songs": lambda: star.build_songs(so()),
        "artists": lambda: star.build_artists(so()),
        "time": lambda: star.build_time(ev()),
    }
    results = []
    for step, build in builders.items():
        if only and step != only:
            continue
        r = wh.run_step(run_id, step, lambda b=build, s=step: {s: b()}, before_commit)
        results.append((step, r.rows))
    return wh.spark.createDataFrame(results, "table_name string, rows_written bigint")


def breaks_rules(spec: TableSpec) -> Column:
    """True for a row with NULL in a required column or a text over its width in UTF-8 bytes."""
    rules = [F.col(c.name).isNull() for c in spec.columns if c.required and c.name != spec.identity]
    rules += [F.coalesce(F.octet_length(c.name) > c.width, F.lit(False)) for c in spec.columns if c.width]
    return reduce(Column.__or__, rules)


def populate_star_strict(wh: Warehouse, events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Fill the star under its column rules; the first table with a bad row is refused and ends the run.

    Every table is built once and checked whole before a row is appended.  Tables behind
    the refused one are checked but not filled.  The refused table and its bad rows per
    column are logged.  Returns (table_name, rows_built, bad_rows, rows_written).
    """
    builders = {
        "songplays": lambda: star.songplay_pairs(events, catalogue),
        "users": lambda: star.build_users(events),
        "songs": lambda: star.build_songs(catalogue),
        "artists": lambda: star.build_artists(catalogue),
        "time": lambda: star.build_time(events),
    }
    report, refused = [], None
    for table, build in builders.items():
        spec = BY_NAME[table]
        rows = wh.scratch(build(), table)
        bad = rows.where(breaks_rules(spec))
        built, wrong = rows.count(), bad.count()
        if wrong and refused is None:
            refused = table
            at_fault = bad.select([F.count_if(breaks_rules(replace(spec, columns=(c,)))).alias(c.name) for c in spec.columns if (c.required or c.width) and c.name != spec.identity])
            logging.getLogger(__name__).warning("%s refused, bad rows per column: %s", table, at_fault.first().asDict())
        if refused is None:
            wh.run_step(uuid.uuid4().hex, table, lambda t=table, r=rows: {t: r})
        wh.drop_scratch()
        report.append((table, built, wrong, 0 if refused else built))
    return wh.spark.createDataFrame(report, "table_name string, rows_built bigint, bad_rows bigint, rows_written bigint")


def run_etl(
    wh: Warehouse,
    log_lines: DataFrame,
    field_maps: DataFrame,
    song_files: DataFrame,
    run_id: str | None = None,
    before_commit=None,
) -> DataFrame:
    """Load staging, then fill the star; returns (table_name, row_count) afterwards.

    Does not reset first.  Passing the ``run_id`` of an interrupted run
    resumes it: committed steps are skipped, the interrupted one is redone.
    """
    run_id = run_id or uuid.uuid4().hex
    load_staging_events(wh, log_lines, field_maps, "events_v3", run_id, before_commit=before_commit)
    load_staging_songs(wh, song_files, run_id, before_commit=before_commit)
    populate_star(wh, run_id, before_commit=before_commit)
    return wh.row_counts()


def run_etl_from_locations(
    spark: SparkSession,
    warehouse_root: str,
    log_location: str,
    field_map_location: str,
    song_location: str,
    map_name: str = "events_v3",
    run_id: str | None = None,
) -> DataFrame:
    """The whole job on three source locations (folders of raw files or Parquet tables).

    Log and catalogue folders are read recursively; the field map location
    holds mapping files or a field-map table.  Returns (table_name,
    row_count) after the run.
    """
    from starmart.sources import raw_files

    wh = Warehouse(spark, warehouse_root)
    run_id = run_id or uuid.uuid4().hex
    maps = raw_files.read_field_maps(spark, field_map_location)
    load_staging_events(wh, raw_files.read_log_lines(spark, log_location), maps, map_name, run_id)
    load_staging_songs(wh, raw_files.read_song_files(spark, song_location), run_id)
    populate_star(wh, run_id)
    return wh.row_counts()
