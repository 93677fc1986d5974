"""Catalog lines: cell cleaning and binding to the stored schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave.functions.cleaning import clean_cell, strip_ws
from skyweave.schemas import CLEAN_LINE_SCHEMA, SOURCE_COLUMNS
from skyweave.sources.tables import ORDER_COL


def clean_source_rows(lines: DataFrame, keep_order: bool = False) -> DataFrame:
    """Clean every catalog line cell by cell, keeping every line.

    The designation loses white space at both ends; NaN and the sentinel
    strings become NULL; doubles are rounded to 7 decimals and positions
    become DECIMAL(11,7).  Integer columns pass through.  Columns missing
    from the input are NULL.  With ``keep_order`` the stored-order column
    read by :func:`read_in_stored_order` is carried along.
    """
    cols = []
    present = set(lines.columns)
    for field in CLEAN_LINE_SCHEMA.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        if field.name == "designation":
            src = strip_ws(src)
        cols.append(clean_cell(src, field.dataType).cast(field.dataType).alias(field.name))
    if keep_order:
        cols.append(F.col(ORDER_COL))
    return lines.select(*cols)


def first_row_per_key(df: DataFrame, key: str, order_col: str = ORDER_COL,
                      columns: list[str] | None = None) -> DataFrame:
    """Keep the first row (by ``order_col``) of every non-NULL key.

    Written as a ``min`` over a struct that leads with the order, so a hot
    key is reduced map-side before the shuffle instead of landing whole in
    one task.
    """
    columns = columns or [c for c in df.columns if c not in (key, order_col)]
    best = F.min(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in columns]))
    return (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(best.alias("_first"))
              .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def stored_source_columns(df: DataFrame) -> DataFrame:
    """Project cleaned lines onto the stored source columns."""
    return df.select(*SOURCE_COLUMNS)


def typed_empty(spark, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
