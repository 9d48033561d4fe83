"""Profiles of the raw JSON: which keys occur, and how listener ids are written.

Objects are framed and parsed as by the loaders; malformed text is skipped.
Keys are walked level by level: each level opens the objects and arrays of
the level above, so the work is proportional to the keys present, and the
walk stops when a level has none left.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.jsonframe import explode_records, frame_records, spread
from starmart.schemas import STAGING_SONGS
from starmart.session import ensure_checkpoint_dir


def json_type(v) -> F.Column:
    """JSON type name of a variant value: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def parsed_objects(log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """(source, v): every well-formed object of the log lines and catalogue files."""
    logs = explode_records(frame_records(spread(log_lines.select("line")), "line"), []).where(~F.col("__malformed"))
    songs = explode_records(frame_records(spread(song_files.select("body")), "body"), []).where(~F.col("__malformed"))
    return logs.select(F.lit("log").alias("source"), "v").unionByName(
        songs.select(F.lit("song").alias("source"), "v")
    )


def _members(parent: Column) -> Column:
    """Members of the object or array ``parent``; ``is_key`` tells keys from array elements.

    An element keeps the path of its array.
    """
    path, value = parent["path"], parent["value"]

    def member(path: Column, value: Column, is_key: bool) -> Column:
        return F.struct(path.alias("path"), json_type(value).alias("type"), value.alias("value"), F.lit(is_key).alias("is_key"))

    keys = F.transform(
        F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
        lambda m: member(F.when(path == "", m["key"]).otherwise(F.concat_ws(".", path, m["key"])), m["value"], True),
    )
    elements = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda v: member(path, v, False))
    return F.when(parent["type"] == "object", keys).otherwise(elements)


def key_occurrences(objects: DataFrame) -> DataFrame:
    """(source, oid, path, type, first) for every key at any depth of every object, objects in arrays included.

    A key path has one row per object and JSON type, and ``first`` is true for one of
    them.  An object's keys are gathered in its own row, so counting the objects that
    hold a key needs no comparison of ids.  Each level is checkpointed to the
    shared checkpoint folder, which keeps the plan of deep levels short.
    """
    ensure_checkpoint_dir(objects.sparkSession)
    whole = F.struct(F.lit("").alias("path"), json_type(F.col("v")).alias("type"), F.col("v").alias("value"))
    level = objects.select(
        "source",
        F.monotonically_increasing_id().alias("oid"),
        F.array(whole).alias("open"),
        F.array().cast("array<struct<path: string, type: string>>").alias("found"),
    )
    while True:
        inside = level.select("source", "oid", F.flatten(F.transform("open", _members)).alias("members"), "found")
        keys = F.transform(F.filter("members", lambda m: m["is_key"]), lambda m: F.struct(m["path"].alias("path"), m["type"].alias("type")))
        nested = F.filter("members", lambda m: m["type"].isin("object", "array"))
        level = inside.select("source", "oid", nested.alias("open"), F.concat("found", keys).alias("found")).checkpoint()
        if level.where(F.size("open") > 0).isEmpty():
            break
    in_order = level.select("source", "oid", F.sort_array("found").alias("found"))
    before = F.get("found", F.col("place") - 1)
    each = in_order.select("source", "oid", "found", F.posexplode("found").alias("place", "key")).select("source", "oid", "key", before.alias("before"))
    return each.where(~F.col("key").eqNullSafe(F.col("before"))).select(
        "source", "oid", "key.path", "key.type", (~F.col("key.path").eqNullSafe(F.col("before.path"))).alias("first")
    )


def used_event_keys(event_paths: list[str]) -> set[str]:
    """Dotted key paths read by a field map, with all their parents."""
    used = set()
    for p in event_paths:
        steps = re.findall(r"\.([A-Za-z_][A-Za-z0-9_]*)|\['([^']+)'\]", p)
        names = [a or b for a, b in steps]
        for i in range(1, len(names) + 1):
            used.add(".".join(names[:i]))
    return used


def source_key_inventory(log_lines: DataFrame, song_files: DataFrame, event_paths: list[str]) -> DataFrame:
    """One row per (source, key_path): objects holding it, whether a loader reads it, JSON types."""
    occ = key_occurrences(parsed_objects(log_lines, song_files))
    log_used = sorted(used_event_keys(event_paths))
    song_used = list(STAGING_SONGS.names)
    used = F.when(F.col("source") == "log", F.col("key_path").isin(log_used)).otherwise(
        F.col("key_path").isin(song_used)
    )
    by_type = occ.groupBy("source", F.col("path").alias("key_path"), "type").agg(F.count_if("first").alias("objects"))
    return (
        by_type.groupBy("source", "key_path")
        .agg(F.sum("objects").alias("objects"), F.array_join(F.array_sort(F.collect_set("type")), ",").alias("value_types"))
        .select("source", "key_path", "objects", used.alias("used"), "value_types")
    )


def user_id_forms(log_lines: DataFrame) -> DataFrame:
    """How ``user.id`` is written: missing, null, number, empty_string, digit_string, other_string."""
    objs = explode_records(frame_records(log_lines.select("line"), "line"), []).where(~F.col("__malformed"))
    uid = F.try_variant_get("v", "$.user.id", "variant")
    typed = objs.select(uid.alias("u")).select(
        "u", json_type(F.col("u")).alias("t"), F.try_variant_get("u", "$", "string").alias("s")
    )
    form = (
        F.when(F.col("u").isNull(), "missing")
        .when(F.col("t") == "null", "null")
        .when(F.col("t") == "number", "number")
        .when(F.col("t") == "string", F.when(F.col("s") == "", "empty_string").when(F.col("s").rlike("^[0-9]+$"), "digit_string").otherwise("other_string"))
        .otherwise(F.concat(F.lit("other_"), F.col("t")))
    )
    example = F.when(F.col("form").isin("missing", "null"), F.lit(None)).otherwise(F.col("s"))
    return (
        typed.select(form.alias("form"), "s")
        .select("form", example.alias("ex"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("objects"), F.min("ex").alias("example"))
    )
