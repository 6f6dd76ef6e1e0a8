"""Stored tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as Parquet under ``base``.

    The scan is lazy: column pruning and filter pushdown reach the Parquet
    reader from whatever the caller selects later.
    """
    return spark.read.parquet(table_path(base, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def names_in(spark: SparkSession, path: str) -> set[str]:
    """Names of the entries directly under a folder; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return {status.getPath().getName() for status in fs.listStatus(p)} if fs.exists(p) else set()
