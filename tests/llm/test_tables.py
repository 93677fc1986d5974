"""Joins that leave large rows where they are."""

import pytest
from pyspark.sql import functions as F

from skyweave.llm import tables


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.range(3000).select(F.col("id").alias("key"), (F.col("id") * 7 % 5).cast("int").alias("n"))


@pytest.mark.parametrize("words", [1, 20, tables.MARK_WORDS])
def test_numbers_are_right_however_many_keys_share_a_mark(numbers, monkeypatch, words):
    monkeypatch.setattr(tables, "MARK_WORDS", words)
    rows = numbers.select(F.col("key").cast("string").alias("text"), "key")
    got = tables.with_small_number(rows, "key", numbers, 2).collect()
    assert sorted(map(tuple, got)) == sorted((str(i), i, i * 7 % 5) for i in range(3000))


@pytest.mark.parametrize("words", [1, tables.MARK_WORDS])
def test_rows_are_split_without_loss(numbers, monkeypatch, words):
    monkeypatch.setattr(tables, "MARK_WORDS", words)
    wanted = numbers.where("key < 100")
    rows = numbers.select("key").union(numbers.sparkSession.createDataFrame([(None,)], "key long"))
    likely, others = ([r.key for r in part.collect()] for part in tables.split_by_marks(rows, "key", wanted))
    assert set(range(100)) <= set(likely) and not set(range(100)) & set(others)
    assert len(likely) + len(others) == 3001
    # With room for the marks, hardly any other row is taken for a wanted one.
    assert words == 1 or len(likely) < 105


def test_rows_are_split_when_nothing_is_wanted(numbers):
    likely, others = tables.split_by_marks(numbers, "key", numbers.where("key < 0"))
    assert likely.isEmpty() and others.count() == 3000
