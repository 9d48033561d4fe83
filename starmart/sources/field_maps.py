"""Field maps: the ordered JSON paths that feed the staging event columns.

A map is a set of rows (map_name, position, json_path); path *i* feeds
staging column *i*.  A map is usable only with one well-formed path for each
of the 18 columns at positions 0..17.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import STAGING_EVENTS

# "$" followed by one or more .name, ['name'] or [n] steps.
JSON_PATH_PATTERN = r"^\$(\.[A-Za-z_][A-Za-z0-9_]*|\['[^']+'\]|\[[0-9]+\])+$"

FIELD_MAP_CHECK_SQL = r"""
SELECT map_name, CAST(COUNT(*) AS INTEGER) AS n_paths,
       (COUNT(*) = 18 AND COUNT(DISTINCT position) = 18 AND MIN(position) = 0 AND MAX(position) = 17
        AND BOOL_AND(regexp_matches(json_path, '^\$(\.[A-Za-z_][A-Za-z0-9_]*|\[''[^'']+''\]|\[[0-9]+\])+$'))) AS valid,
       CASE WHEN COUNT(*) <> 18 THEN 'wrong_count'
            WHEN COUNT(DISTINCT position) <> 18 OR MIN(position) <> 0 OR MAX(position) <> 17 THEN 'bad_position'
            WHEN NOT BOOL_AND(regexp_matches(json_path, '^\$(\.[A-Za-z_][A-Za-z0-9_]*|\[''[^'']+''\]|\[[0-9]+\])+$')) THEN 'bad_path'
       END AS problem
FROM field_maps GROUP BY map_name
"""


class FieldMapError(ValueError):
    """A field map that cannot drive the event load."""


def field_map_check(field_maps: DataFrame) -> DataFrame:
    """One row per map: n_paths, valid and the first problem found (or NULL)."""
    n = len(STAGING_EVENTS.columns)
    agg = field_maps.groupBy("map_name").agg(
        F.count("*").cast("int").alias("n_paths"),
        F.count_distinct("position").alias("n_pos"),
        F.min("position").alias("lo"),
        F.max("position").alias("hi"),
        F.bool_and(F.col("json_path").rlike(JSON_PATH_PATTERN)).alias("paths_ok"),
    )
    problem = (
        F.when(F.col("n_paths") != n, "wrong_count")
        .when((F.col("n_pos") != n) | (F.col("lo") != 0) | (F.col("hi") != n - 1), "bad_position")
        .when(~F.col("paths_ok"), "bad_path")
    )
    return agg.select("map_name", "n_paths", problem.alias("problem")).select(
        "map_name", "n_paths", F.col("problem").isNull().alias("valid"), "problem"
    )


def resolve_paths(field_maps: DataFrame, map_name: str) -> list[str]:
    """The map's paths in column order, or ``FieldMapError`` if the map is unusable.

    Runs before any event line is read.  A map has a few dozen rows, so it is
    the only data collected to the driver.
    """
    rows = field_maps.where(F.col("map_name") == map_name).select("position", "json_path").collect()
    n = len(STAGING_EVENTS.columns)
    if len(rows) != n:
        raise FieldMapError(f"field map {map_name!r} has {len(rows)} paths, expected {n}")
    by_pos = {r["position"]: r["json_path"] for r in rows}
    if sorted(by_pos) != list(range(n)):
        raise FieldMapError(f"field map {map_name!r} positions are not 0..{n - 1}")
    import re

    bad = [p for p in by_pos.values() if not re.match(JSON_PATH_PATTERN, p)]
    if bad:
        raise FieldMapError(f"field map {map_name!r} has malformed paths: {bad}")
    return [by_pos[i] for i in range(n)]
