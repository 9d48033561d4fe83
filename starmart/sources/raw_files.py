"""Raw source files: reading them, listing them and previewing them.

Event logs arrive as JSON-lines files (one per day and writer) and the
catalogue as one small JSON file per song, in nested folders.  Both are
handled as two relations:

* log lines ``(log_file, line_no, line)``;
* catalogue files ``(path, body)``.

They are read either from Parquet tables of that shape or straight from a
folder prefix of text files, recursively (nested folders are otherwise
silently skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LIST_SOURCE_FILES_SQL = """
SELECT log_file AS path, SUM(octet_length(encode(line)) + 1) AS n_bytes, COUNT(*) AS n_lines
FROM log_lines GROUP BY log_file
UNION ALL
SELECT path, octet_length(encode(body)) AS n_bytes,
       length(body) - length(replace(body, chr(10), ''))
         + CASE WHEN body <> '' AND NOT ends_with(body, chr(10)) THEN 1 ELSE 0 END AS n_lines
FROM song_files
"""

SAMPLE_SOURCE_RECORDS_SQL = """
SELECT log_file AS path, line_no, line AS text FROM log_lines
WHERE log_file = (SELECT max(log_file) FROM log_lines)
UNION ALL
SELECT path, 1 AS line_no, body AS text FROM (
  SELECT path, body, row_number() OVER (ORDER BY path) AS rn, count(*) OVER () AS n FROM song_files
) WHERE rn = least(6, n)
"""


def read_log_lines(spark: SparkSession, location: str) -> DataFrame:
    """Log lines from a Parquet table, or from every text file under a prefix."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location).select("log_file", "line_no", "line")
    meta = F.col("_metadata")
    lines = (
        spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(location)
        .select(meta["file_path"].alias("log_file"), meta["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    )
    # A large file is read in blocks by several tasks: number the lines of each block, and
    # start behind those of the blocks before it.
    blocks = lines.groupBy("log_file", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("log_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("log_file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["log_file", "block"]).select("log_file", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_song_files(spark: SparkSession, location: str) -> DataFrame:
    """Catalogue files from a Parquet table, or every file under a prefix."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location).select("path", "body")
    return (
        spark.read.option("recursiveFileLookup", True)
        .option("wholetext", True)
        .text(location)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    )


def list_source_files(
    log_lines: DataFrame, song_files: DataFrame, prefix: str | None = None, limit: int | None = None
) -> DataFrame:
    """Inventory of raw files with their sizes in bytes and lines.

    A log file's bytes are its lines' UTF-8 bytes plus one newline each; a
    catalogue file counts its newlines, plus one for a non-empty last line
    without one.  ``prefix`` filters paths; ``limit`` keeps the first paths
    in byte order (a top-k, not a full sort).
    """
    logs = log_lines.groupBy(F.col("log_file").alias("path")).agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("n_bytes"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
    )
    body = F.col("body")
    songs = song_files.select(
        "path",
        F.octet_length(body).cast("long").alias("n_bytes"),
        (
            (F.length(body) - F.length(F.regexp_replace(body, "\n", "")))
            + F.when((body != "") & ~body.endswith("\n"), 1).otherwise(0)
        )
        .cast("long")
        .alias("n_lines"),
    )
    out = logs.unionByName(songs)
    if prefix:
        out = out.where(F.col("path").startswith(prefix))
    if limit is not None:
        out = out.orderBy(F.col("path").cast("binary")).limit(limit)
    return out


def sample_source_records(log_lines: DataFrame, song_files: DataFrame, song_index: int = 6) -> DataFrame:
    """Every line of the last log file, and the sixth catalogue file in path order.

    Both picks are small top-k selections; only the chosen file's rows are
    returned.
    """
    last_log = log_lines.agg(F.max(F.col("log_file").cast("binary")).alias("p"))
    events = log_lines.join(
        F.broadcast(last_log), F.col("log_file").cast("binary") == F.col("p"), "left_semi"
    ).select(F.col("log_file").alias("path"), F.col("line_no").cast("int").alias("line_no"), F.col("line").alias("text"))
    first_n = song_files.select("path", "body").orderBy(F.col("path").cast("binary")).limit(song_index)
    pick = first_n.orderBy(F.col("path").cast("binary").desc()).limit(1)
    songs = pick.select("path", F.lit(1).alias("line_no"), F.col("body").alias("text"))
    return events.unionByName(songs)


def read_field_maps(spark: SparkSession, location: str) -> DataFrame:
    """Field maps from a Parquet table, or from mapping files ``{"jsonpaths": [...]}``.

    A mapping file's name (without extension) becomes its map name and the
    position of a path in the list its column position.
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location).select("map_name", "position", "json_path")
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("wholetext", True)
        .text(location)
        .select(F.col("_metadata.file_name").alias("name"), F.col("value").alias("body"))
    )
    paths = F.from_json("body", "struct<jsonpaths: array<string>>").getField("jsonpaths")
    return files.select(
        F.regexp_replace("name", r"\.[^.]*$", "").alias("map_name"), F.posexplode(paths).alias("position", "json_path")
    ).select("map_name", F.col("position").cast("int").alias("position"), "json_path")
