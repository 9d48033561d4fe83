"""Staging loaders: raw JSON records to typed, validated staging rows.

Values are read from each record's variant by path (a field map for events,
the column names themselves for catalogue records) and converted to the
declared column type:

* a missing path or a JSON null gives NULL;
* for numeric columns empty text is NULL, other text that does not convert
  or is out of range is a *type* fault; decimals round half away from zero;
* a whole JSON number fits an integer column however it is written (``2e2``);
* text is kept exactly (case, blanks, Unicode; escapes decoded);
* NULL in a required column is a *not_null* fault, and text longer in UTF-8
  bytes than the column's width is a *width* fault.

All checks run row by row inside the scan's tasks; only the (rare) faulty
records are grouped to report the first fault of a line or a file.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.jsonframe import explode_records, frame_records, spread
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec

REJECT_COLUMNS = ["source", "location", "reason", "column_name"]
FAULT_KINDS = ("type", "not_null", "width")


INTEGERS = ("short", "integer", "long")


def _whole_number(raw: Column, found: Column, dtype) -> Column:
    """A JSON number with a point or an exponent as an integer, NULL if it has a fraction or is text."""
    exact = raw.try_cast("decimal(38,10)")
    is_number = F.schema_of_variant(found).rlike("^(DOUBLE|FLOAT|DECIMAL)")
    return F.when(raw.rlike("[.eE]") & is_number & (exact == F.floor(exact)), exact.try_cast(dtype))


def _convert(raw: Column, col, malformed: Column, found: Column) -> dict[str, Column]:
    if col.dtype.typeName() == "string":
        value = raw
        type_fault = F.lit(False)
    else:
        number = raw.try_cast(col.dtype)
        if col.dtype.typeName() in INTEGERS:
            number = F.coalesce(number, _whole_number(raw, found, col.dtype))
        value = F.when(raw == "", F.lit(None)).otherwise(number).cast(col.dtype)
        type_fault = F.coalesce(raw.isNotNull() & (raw != "") & value.isNull(), F.lit(False))
    null_fault = (value.isNull() & ~type_fault) if col.required else F.lit(False)
    if col.width is not None:
        width_fault = F.coalesce(F.octet_length(value) > col.width, F.lit(False))
    else:
        width_fault = F.lit(False)
    ok = ~malformed
    return {"value": value, "type": ok & type_fault, "not_null": ok & null_fault, "width": ok & width_fault}


def song_paths(spec: TableSpec = STAGING_SONGS) -> list[str]:
    """Automatic mapping: each column reads the top-level key of exactly its name."""
    return [f"$['{c}']" for c in spec.names]


def stage_records(records: DataFrame, spec: TableSpec, paths: list[str], keep: list[str]) -> DataFrame:
    """Typed staging columns, per-column fault flags and the record's first fault.

    Malformed text arrives as one row with ``__malformed`` set and gets the
    fault ``malformed``.  Output: ``keep`` + ``rec_no`` + the spec's columns + ``__f_<kind>_<column>``
    flags + ``__fault`` (struct of reason and column_name, NULL when valid).
    """
    malformed = F.col("__malformed")
    # Extract each path once; conversions and checks then read plain strings.
    raws = records.select(
        *keep, "rec_no", "__malformed", "v",
        *[F.try_variant_get("v", p, "string").alias(f"__raw_{c.name}") for c, p in zip(spec.columns, paths)],
    )
    conv = [
        (c, _convert(F.col(f"__raw_{c.name}"), c, malformed, F.try_variant_get("v", p, "variant")))
        for c, p in zip(spec.columns, paths)
    ]
    flags, values = [], []
    for c, d in conv:
        values.append(d["value"].alias(c.name))
        for k in FAULT_KINDS:
            flags.append(d[k].alias(f"__f_{k}_{c.name}"))
    first = F.when(malformed, F.struct(F.lit("malformed").alias("reason"), F.lit(None).cast("string").alias("column_name")))
    for c, _ in conv:
        for k in FAULT_KINDS:
            cond = F.col(f"__f_{k}_{c.name}")
            item = F.struct(F.lit(k).alias("reason"), F.lit(c.name).alias("column_name"))
            first = first.when(cond, item)
    staged = raws.select(*keep, "rec_no", "__malformed", *values, *flags).withColumn("__fault", first)
    # Filters on the fault must run on the computed columns: without this
    # node Catalyst would inline all conversions and checks into every filter
    # above and evaluate them again for every use.  It also counts records.
    return staged.observe(f"staged_{spec.name}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("records"))


def valid_rows(staged: DataFrame, spec: TableSpec) -> DataFrame:
    return staged.where(F.col("__fault").isNull()).select(*spec.names)


# --------------------------------------------------------------------------- events


def frame_log_lines(log_lines: DataFrame) -> DataFrame:
    return frame_records(spread(log_lines.select("log_file", "line_no", "line")), "line")


def stage_events(log_lines: DataFrame, paths: list[str]) -> DataFrame:
    """Staged records of the event log lines (see ``stage_records``)."""
    records = explode_records(frame_log_lines(log_lines), ["log_file", "line_no"])
    return stage_records(records, STAGING_EVENTS, paths, ["log_file", "line_no"])


def event_rejects(staged: DataFrame) -> DataFrame:
    """One row per bad non-blank line with its first fault.

    Malformed text comes first, then the first faulty column in staging order
    over all records of the line, then the kind of fault.

    Only faulty records are shuffled, grouped by their line.
    """
    order = F.array(*[F.lit(c) for c in STAGING_EVENTS.names])
    place = F.coalesce(F.array_position(order, F.col("__fault.column_name")), F.lit(0)).alias("place")
    kind = F.array_position(F.array(*[F.lit(k) for k in FAULT_KINDS]), F.col("__fault.reason")).alias("kind")
    return (
        staged.where(F.col("__fault").isNotNull())
        .groupBy("log_file", "line_no")
        .agg(F.min_by("__fault", F.struct(place, kind, F.col("rec_no"))).alias("f"))
        .select(
            F.col("log_file").alias("source"),
            F.col("line_no").cast("string").alias("location"),
            F.col("f.reason").alias("reason"),
            F.col("f.column_name").alias("column_name"),
        )
    )


# --------------------------------------------------------------------------- songs


def frame_song_files(song_files: DataFrame) -> DataFrame:
    return frame_records(spread(song_files.select("path", "body")), "body")


def stage_songs(song_files: DataFrame) -> DataFrame:
    """Staged records of the catalogue files (see ``stage_records``)."""
    records = explode_records(frame_song_files(song_files), ["path"])
    return stage_records(records, STAGING_SONGS, song_paths(), ["path"])


def song_rejects(staged: DataFrame) -> DataFrame:
    """One row per catalogue file with a malformed body or a bad record.

    ``location`` is the 1-based index of the first bad record ("1" for a
    malformed body).
    """
    return (
        staged.where(F.col("__fault").isNotNull())
        .groupBy("path")
        .agg(F.min_by(F.struct("rec_no", "__fault"), "rec_no").alias("f"))
        .select(
            F.col("path").alias("source"),
            F.greatest(F.col("f.rec_no"), F.lit(1)).cast("string").alias("location"),
            F.col("f.__fault.reason").alias("reason"),
            F.col("f.__fault.column_name").alias("column_name"),
        )
    )


# --------------------------------------------------------------------------- counts


def violation_counts(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """All faults per (column, kind) of one target, plus malformed text, counts above zero.

    One partial aggregate per input, then a tiny unpivot.
    """
    aggs = [
        F.count_if(F.col(f"__f_{k}_{c}")).alias(f"{c}|{k}") for c in spec.names for k in FAULT_KINDS
    ]
    per_col = staged.agg(*aggs, F.count_if(F.col("__malformed")).alias("malformed|malformed"))
    stacked = per_col.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), F.lit(k).alias("kind"), F.col(f"`{c}|{k}`").alias("violations")
                    )
                    for c in spec.names
                    for k in FAULT_KINDS
                ],
                F.struct(
                    F.lit(None).cast("string").alias("column_name"),
                    F.lit("malformed").alias("kind"),
                    F.col("`malformed|malformed`").alias("violations"),
                ),
            )
        ).alias("x")
    ).select("x.*")
    return (
        stacked.where(F.col("violations") > 0)
        .select(F.lit(spec.name).alias("target"), "column_name", "kind", F.col("violations").cast("long"))
    )


def staging_violation_counts(log_lines: DataFrame, event_paths: list[str], song_files: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [
            violation_counts(stage_events(log_lines, event_paths), STAGING_EVENTS),
            violation_counts(stage_songs(song_files), STAGING_SONGS),
        ],
    )
