"""Intermediate tables of multi-step operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyweave.session import checkpoint_root

# Marks of keys fill at most so many numbers of 64 bits, however many keys there are.
MARK_WORDS = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _word(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARK_WORDS))


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(64)).cast("int")


def _marks(key: str, *wanted: Column) -> list[Column]:
    """Per condition the bits of the keys that meet it."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(key))
    return [F.coalesce(F.bit_or(F.when(w, one)), F.lit(0)).alias(f"_bits{i}") for i, w in enumerate(wanted)]


def split_by_marks(df: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may occur in ``wanted``, and rows whose key surely doesn't.

    Every wanted key marks one bit.  The marks have a bounded size and are broadcast, so
    a join of the first part shuffles few rows in vain, and the second part needs none.
    """
    marks = wanted.groupBy(_word(key).alias("_word")).agg(*_marks(key, F.lit(True)))
    marked = (_word(key) == F.col("_word")) & (F.getbit("_bits0", _bit(key)) == 1)
    return df.join(F.broadcast(marks), marked, "left_semi"), df.join(F.broadcast(marks), marked, "left_anti")


def with_small_number(df: DataFrame, key: str, numbers: DataFrame, most: int) -> DataFrame:
    """Join df with ``numbers`` (key, number), which has each of its keys once.

    Keys mark one bit for their number.  Where a row finds the mark of one number from 0 to
    ``most`` only, that is its own; other rows are joined, so few large rows are shuffled.
    """
    name = numbers.columns[1]
    marks = numbers.groupBy(_word(key).alias("_word")).agg(
        *_marks(key, *(F.col(name) == n for n in range(most + 1)), F.col(name) > most))
    *marked, larger = [F.getbit(f"_bits{n}", _bit(key)) == 1 for n in range(most + 2)]
    found = df.where(F.col(key).isNotNull()).withColumn("_word", _word(key)).join(F.broadcast(marks), "_word")
    alone = ~larger & (sum((m.cast("int") for m in marked), F.lit(0)) == 1)
    sure = found.where(alone).withColumn(name, F.coalesce(*(F.when(m, F.lit(n)) for n, m in enumerate(marked))))
    return (sure.select(*df.columns, name)
            .unionByName(found.where(~alone).select(df.columns).join(numbers, key).select(*df.columns, name)))
