"""Reading the given Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COL = "_order"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one given table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_in_stored_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with an ``_order`` column giving its stored order.

    The order is (file path, row index in file), captured at the scan, before
    any shuffle can reorder rows, so "first row wins" rules stay exact.
    """
    df = spark.read.parquet(path)
    return df.withColumn(ORDER_COL, F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row")))
