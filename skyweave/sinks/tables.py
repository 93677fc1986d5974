"""Stored tables: Parquet folders under one warehouse root.

The job code only appends or writes whole tables; Spark's commit protocol
makes each write all-or-nothing, and every job that resumes work reads the
target first so a rerun never adds a row twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableNotEmptyError(RuntimeError):
    """Raised when a load would add rows to a table that already holds some."""


class RejectedLinesError(ValueError):
    """Raised by a strict load when some input lines cannot be read."""


class Warehouse:
    """A folder of Parquet tables, one subfolder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """The table's folder: its newest committed version, if it was ever replaced."""
        return max(self._versions(name), default=f"{self.root}/{name}")

    def _versions(self, name: str) -> list[str]:
        """Folders of committed replacements.  Spark writes the marker when all rows are in place."""
        fs, committed = self._hadoop(f"{self.root}/_versions/{name}/*/_SUCCESS")
        return [marker.getPath().getParent().toString() for marker in fs.globStatus(committed) or []]

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(hadoop_conf), p

    def _fs_path(self, name: str):
        return self._hadoop(self.path(name))

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(name)
        return fs.exists(p)

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Create an empty table with ``schema`` unless it exists already."""
        if not self.exists(name):
            fs, p = self._fs_path(name)
            fs.mkdirs(p)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; with ``schema`` an empty (just created) table reads
        as an empty frame."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def is_empty(self, name: str, schema: T.StructType) -> bool:
        """Whether a table is absent or holds no committed row.

        The schema lets a folder read as empty that an interrupted write left.
        """
        return not self.exists(name) or self.read(name, schema).isEmpty()

    def finished(self, name: str) -> bool:
        """Whether a write to the table was committed."""
        fs, marker = self._hadoop(f"{self.path(name)}/_SUCCESS")
        return fs.exists(marker)

    def top_id(self, name: str, schema: T.StructType) -> int:
        """The largest stored id, or 0."""
        if not self.exists(name):
            return 0
        return self.read(name, schema).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def add_missing(self, rows: DataFrame, name: str, schema: T.StructType, keys: list[str]) -> DataFrame:
        """Append the rows whose keys the table does not hold yet and return the table.

        Repeating a load, or taking up one that stopped midway, adds only what is missing.
        """
        self.create_if_absent(name, schema)
        new = rows.join(self.read(name, schema).select(*keys), keys, "left_anti")
        self.append(new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), name)
        return self.read(name, schema)

    def load_into_empty(self, df: DataFrame, name: str, schema: T.StructType,
                        allow_append: bool = False) -> DataFrame:
        """Create ``name`` if absent, refuse a non-empty one, then write ``df``.

        An absent table is created by the write itself.
        """
        if self.exists(name) and not allow_append and not self.is_empty(name, schema):
            raise TableNotEmptyError(f"table {name!r} already holds rows")
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        self.append(rows, name)
        return self.read(name)

    def overwrite_partitioned(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Write a table split into one folder per value of ``column``, so
        readers of one value scan only its folder."""
        df.write.mode("overwrite").partitionBy(column).parquet(self.path(name))
        # With an explicit schema an empty result (no partition folders) reads back empty.
        fields = [f for f in df.schema.fields if f.name != column] + \
                 [f for f in df.schema.fields if f.name == column]
        return self.read(name, T.StructType(fields))

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def replace(self, df: DataFrame, name: str) -> None:
        """Put ``df`` in the place of a table that it may have been read from.

        The rows go to a new folder, which counts as the table once Spark has committed
        it.  A stop before that changes nothing, and there is no moment without a table.
        Former versions stay where they are, for readers that are still at them.
        """
        number = len(self._versions(name)) + 1
        df.write.parquet(f"{self.root}/_versions/{name}/{number:08d}-{uuid.uuid4().hex[:12]}")


def create_tables(warehouse: Warehouse, tables: dict[str, T.StructType]) -> None:
    """Create every table in ``tables`` that does not exist yet, empty and
    typed, leaving existing tables alone."""
    for name, schema in tables.items():
        if not warehouse.exists(name):
            warehouse.spark.createDataFrame([], schema).write.mode("ignore").parquet(warehouse.path(name))
