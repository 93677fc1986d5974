"""Keys and integrity: stable ids, unique names, anti joins."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave.functions.cleaning import strip_ws


def assign_ids(df: DataFrame, order_cols: list[str], id_col: str = "id",
               start=0, num_partitions: int | None = None,
               persisted: list | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... (plus ``start``) in ``order_cols`` order.

    No single task sees all rows: the rows are range-partitioned and sorted
    within each range, the small table of per-range counts (one row per
    range, so its size is fixed by ``num_partitions``) is turned into
    offsets and broadcast back.  With a unique order the ids depend only on
    the data, never on partitioning.  ``start`` may be a literal or a Column.

    The ranged rows are persisted so the count pass and the numbering pass
    see the same range boundaries; a lost block is rebuilt from the same
    shuffle, whose partitioner is fixed once sampled.  Pass a list as
    ``persisted`` to receive that cached frame and release it (see
    :func:`release`) once the result has been written.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_rng", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_rng").cast("long"), 33))
                .persist(StorageLevel.MEMORY_AND_DISK))
    if persisted is not None:
        persisted.append(ranged)
    counts = ranged.groupBy("_rng").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_rng", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if not isinstance(start, (int, float)) else F.lit(int(start))
    out = ranged.join(F.broadcast(offsets), "_rng")
    return out.withColumn(id_col, (start_col + F.col("_off") + F.col("_pos") + 1).cast("long")) \
              .drop("_rng", "_pos", "_off")


def release(persisted: list) -> None:
    """Unpersist frames cached by :func:`assign_ids`."""
    while persisted:
        persisted.pop().unpersist()


def exclude_names(df: DataFrame, names: DataFrame, key: str = "designation") -> DataFrame:
    """Drop rows whose ``key`` appears in ``names``; unknown names do nothing."""
    return df.join(names.select(F.col(key)).distinct(), key, "left_anti")


def unresolved_sources(sources: DataFrame, matches: DataFrame,
                       source_id: str = "id", match_ref: str = "file_id") -> DataFrame:
    """Sources with a position and no row in the match table yet.

    Sources that found nothing before leave no row, so they are searched
    again on every run.
    """
    positioned = sources.where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    done = matches.select(F.col(match_ref).alias(source_id)).where(F.col(source_id).isNotNull())
    return positioned.join(done, source_id, "left_anti")


def orphan_matches(matches: DataFrame, sources: DataFrame,
                   match_ref: str = "file_id", source_id: str = "id") -> DataFrame:
    """Match rows whose non-NULL reference names no stored source."""
    known = sources.select(F.col(source_id).alias(match_ref))
    return matches.where(F.col(match_ref).isNotNull()).join(known, match_ref, "left_anti")


def duplicate_designations(lines: DataFrame, key: str = "designation",
                           file_col: str = "src_file") -> DataFrame:
    """Names on more than one catalog line, and whether the repeats agree.

    Rows agree when every column except the name and file matches exactly,
    NULL equal to NULL and NaN to NaN: Spark's ordering treats both so, and
    a group is identical when the least and greatest row coincide.
    """
    others = [c for c in lines.columns if c not in (key, file_col) and not c.startswith("_")]
    row = F.struct(*[F.col(c) for c in others])
    g = (lines.withColumn("_key", strip_ws(key))
              .groupBy("_key")
              .agg(F.count("*").alias("n_rows"),
                   F.count_distinct(file_col).alias("n_files"),
                   F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    return g.where(F.col("n_rows") > 1).select(
        F.col("_key").alias(key), "n_rows", "n_files",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys held by more than one row."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
              .where(F.col("count") > 1))
