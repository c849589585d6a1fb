"""Tables that jobs change in place: merged by key, or replaced one partition at a time.

Plain Parquet has no MERGE. A merged table is therefore kept as complete versions, each in
a folder of its own; readers take the newest one that was written to its end, so a job that
fails halfway leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.operators import merge


def numbered_folders(spark: SparkSession, path: str, name: str, finished: bool = True) -> list[int]:
    """The numbers n of the folders `path`/`name`=n, in order, by listing them; no data is read.

    `finished` leaves out those whose write did not end.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    found = [status.getPath() for status in files.listStatus(root) if status.getPath().getName().startswith(f"{name}=")]
    if finished:
        found = [folder for folder in found if files.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))]
    return sorted(int(folder.getName().partition("=")[2]) for folder in found)


class StoredTable:
    """A table under `path` that `merge` changes by key."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def read(self) -> DataFrame:
        """The newest version, or no rows before the first."""
        if versions := numbered_folders(self.spark, self.path, "version"):
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={versions[-1]}")
        return self.spark.createDataFrame([], self.schema)

    def merge(self, source: DataFrame, keys: list[str], rules: dict[str, str], order: str | None = None) -> DataFrame:
        """Writes a version with the rows of `source` merged in, by a rule per column (see `operators.merge`), and reads it."""
        merged, _ = merge.upsert(self.read(), source, keys, rules, order)
        last = max(numbered_folders(self.spark, self.path, "version", finished=False), default=0)
        merged.write.parquet(f"{self.path}/version={last + 1}")
        return self.read()


def replace_partition(rows: DataFrame, path: str, column: str, value: str) -> DataFrame:
    """Writes `rows` as all that the table under `path` has for `column` = `value`, and reads the whole table.

    Other partitions are not touched. Without rows the partition is empty afterwards:
    Spark's own partition overwrite only replaces partitions that new rows fall into, so
    there the empty table is written to the partition's folder by name.
    """
    schema = StructType([*rows.drop(column).schema, *rows.select(F.lit(value).alias(column)).schema])
    kept = rows.drop(column).persist()
    if kept.isEmpty():
        kept.write.mode("overwrite").parquet(f"{path}/{column}={value}")
    else:
        dated = kept.withColumn(column, F.lit(value))
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    kept.unpersist()
    return rows.sparkSession.read.schema(schema).parquet(path)
