"""Quality checks on staged catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Rows equal in every column but ``id_col`` (NULL = NULL, NaN = NaN).

    The other columns form one struct key; Spark groups and joins structs
    with NULL fields equal and NaN normalised, which is exactly this rule.
    Group sizes are aggregated map-side and joined back to the rows, so a
    huge group of copies is never gathered into one list.  Returns (id,
    keep_id, group_size) for groups of two or more.
    """
    others = [c for c in df.columns if c != id_col]
    keyed = df.select(F.col(id_col), F.struct(*others).alias("_k"))
    groups = (keyed.groupBy("_k")
                   .agg(F.min(id_col).alias("keep_id"), F.count("*").alias("group_size"))
                   .where(F.col("group_size") > 1))
    return keyed.join(groups, "_k").select(id_col, "keep_id", "group_size")
