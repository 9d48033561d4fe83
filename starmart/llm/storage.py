"""Intermediate tables of the corpus operators.

Every table goes to Parquet below the shared folder the cluster names in
``spark.checkpoint.dir``: later steps then read bounded columns instead of
recomputing, and a lost executor costs only its running tasks.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_end_with_the_write(spark: SparkSession):
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


class RunTables:
    """Tables of one run of an operator, in a folder no other run uses."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self._count = 0
        self._stored: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table; its shuffle files go at once."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        with _shuffle_files_end_with_the_write(self.spark):
            df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table._run_path = path
        self._stored.add(path)
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this run wrote and no longer reads."""
        path = getattr(table, "_run_path", None)
        if path not in self._stored:
            raise ValueError("only tables kept by this run can be dropped")
        self._delete(path)

    def drop_all_but(self, *tables: DataFrame) -> None:
        """Delete every table that this run wrote, except those given."""
        for path in self._stored - {t._run_path for t in tables}:
            self._delete(path)

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        self._stored.discard(path)
