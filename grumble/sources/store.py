"""Writing tables, exports and snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from grumble import session


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to the end. The folder of an interrupted first write lacks
    the mark that Spark leaves at the end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing an earlier run at the same path (reruns never append)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result table to a fresh folder inside ``path`` and return it read back, which also
    cuts the lineage. Tables returned by earlier calls stay readable."""
    own = f"{path}/run-{uuid.uuid4().hex[:12]}"
    write_table(df, own)
    return spark.read.parquet(own)


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder under the shared output root and return it
    read back: the lineage is cut, a lost executor costs no recomputation before this point, and
    no later run overwrites it."""
    spark = df.sparkSession
    path = session.run_path(spark, "work", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV export with a header; arrays must be turned into text by the caller."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def insert_if_absent(spark: SparkSession, batch: DataFrame, key: str, path: str) -> DataFrame:
    """Append to the collection at ``path`` only the batch rows whose key is not there yet, so
    replaying a batch adds nothing; returns the collection. A first write that was interrupted is
    written anew."""
    if table_exists(spark, path):
        existing = spark.read.parquet(path).select(key)
        fresh = batch.join(existing, key, "left_anti")
        fresh.write.mode("append").parquet(path)
    else:
        batch.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
