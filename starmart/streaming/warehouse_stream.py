"""The whole job as a stream: log lines and catalogue files keep all seven tables current.

Both sources feed one query, so its micro-batches follow each other and none misses
the rows of another.  What earlier batches brought is read from the warehouse itself: a
song finds the plays that came before it however long ago, and no state grows beside the
tables.  Every batch is one atomic step named by its number.  A batch that runs again after
a stop is either found committed and skipped, or done anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.changes import load_delivery
from starmart.plans.warehouse import Warehouse

LINE_COLUMNS = "log_file string, line_no int, line string"
FILE_COLUMNS = "path string, body string"


def _source(spark: SparkSession, folder: str, columns: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(columns).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def stream_warehouse(
    wh: Warehouse,
    lines_folder: str,
    songs_folder: str,
    field_maps: DataFrame,
    files_per_batch: int = 100,
    map_name: str = "events_v3",
    before_commit=None,
) -> DataFrame:
    """Take all waiting files of both folders into the warehouse; (table_name, row_count) afterwards.

    ``lines_folder`` holds Parquet files of (log_file, line_no, line), ``songs_folder`` of (path,
    body).  Call it again, or schedule it, to take what arrives later: the checkpoint lies
    in the warehouse folder.
    """
    lines = _source(wh.spark, lines_folder, LINE_COLUMNS, files_per_batch)
    songs = _source(wh.spark, songs_folder, FILE_COLUMNS, files_per_batch)
    both = lines.unionByName(songs, allowMissingColumns=True)

    def take(batch: DataFrame, number: int) -> None:
        arrived = [
            batch.where(F.col("log_file").isNotNull()).select("log_file", "line_no", "line"),
            batch.where(F.col("path").isNotNull()).select("path", "body"),
        ]
        load_delivery(wh, arrived[0], field_maps, arrived[1], map_name, "stream", f"batch-{number:09d}", before_commit)

    query = (
        both.writeStream.foreachBatch(take).trigger(availableNow=True)
        .option("checkpointLocation", f"{wh.root}/_stream").start()
    )
    query.awaitTermination()
    return wh.row_counts()
