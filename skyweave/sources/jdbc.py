"""Parallel copies of the stored tables to and from a relational database.

Reads split the table into ``num_partitions`` ranges of an integer key
(normally ``id``), one connection per range, so no single task or the
driver carries the table.  Writes use one batched connection per partition.
The JDBC driver of the target database must be on Spark's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(df: DataFrame, key: str) -> tuple[int, int]:
    """Smallest and largest key, the only values the driver needs."""
    row = df.agg(F.min(key), F.max(key)).first()
    return (row[0] or 0), (row[1] or 0)


def read_table(spark: SparkSession, url: str, table: str, key: str = "id",
               lower: int | None = None, upper: int | None = None,
               num_partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in parallel ranges of ``key``.

    Without bounds, they are looked up with one aggregate query.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                                 properties=props).first()
        lower, upper = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper + 1,
                           numPartitions=num_partitions, properties=props)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                num_partitions: int | None = None, batch_size: int = 10_000,
                properties: dict | None = None) -> None:
    """Write ``df`` with one batched connection per partition."""
    if num_partitions:
        df = df.repartition(num_partitions)
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def sync_tables(tables: dict[str, DataFrame], url: str, mode: str = "append",
                properties: dict | None = None) -> None:
    """Copy several stored tables (source, subjects, classifications, match
    tables) to the database, each as its own parallel write."""
    for name, df in tables.items():
        write_table(df, url, name, mode=mode, properties=properties)
