"""Dealing documents to shards so that bytes, tokens and rows all come out even.

This is vector bin packing.  Every group of equal texts is a vector of its shares of
all bytes, tokens and rows, and each shard starts with an equal part of all three to
fill.  Largest first, a group goes to the shard whose remaining part has the highest
dot product with the group's vector, so a shard that still lacks rows takes groups of
short texts and one that lacks bytes takes long ones.

Only groups above a fixed share of a shard are placed one by one; their number is
limited by that share, however large the table.  Smaller ones are first put together,
by a hash of their text, into a fixed number of bundles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyweave.llm.mixing import word_count
from skyweave.llm.tables import stored

SHARDS = 16
# Groups above this part of a shard are placed alone; a shard gets as many bundles of smaller ones.
PARTS = 256
# Documents of a shard are numbered in this many cells at once.
CELLS = 4096
MEASURES = ["size", "tokens", "rows"]
# Bytes count most where a group can't even out all three.
WEIGHTS = (16, 1, 1)


def pack(vectors: np.ndarray, shards: int, weights: tuple = WEIGHTS) -> np.ndarray:
    """The shard of each vector; every column is a resource whose total is to be spread evenly."""
    total = vectors.sum(axis=0)
    share = vectors / np.where(total, total, 1)
    left = np.full((shards, vectors.shape[1]), 1 / shards)
    found = np.zeros(len(vectors), int)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        found[i] = shard = int(np.argmax(left @ (share[i] * weights)))
        left[shard] -= share[i]
    return found


def place_in_shards(docs: DataFrame, shards: int = SHARDS, tokens: Column | None = None,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The shard of every document and its place there.

    Returns (id, size, tokens, text_crc32, shard, slot).  ``size`` is the text's UTF-8
    bytes and one more, ``tokens`` counts words unless another count is given, and slots
    number a shard's documents from 0 without gaps, in an order that mixes sources.
    Equal texts share a shard; a group that would fill more than one is dealt to
    all of them.  Null texts are a group of their own with no bytes.  Rows that repeat
    an id are documents of their own.  Other columns are ignored.
    """
    text = F.col(text_column)
    measured = stored(docs.select(
        F.col(id_column).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        (word_count(text) if tokens is None else tokens).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.crc32(F.coalesce(text.cast("binary"), F.lit(b""))).alias("text_crc32"), F.xxhash64(text).alias("group")),
        "document-measures")
    sums = [F.sum(c).alias(c) for c in MEASURES]
    total = measured.agg(*sums).first()
    part = {c: (total[c] or 0) / shards for c in MEASURES}
    filled = F.greatest(F.lit(0.0), F.lit(0.0), *(F.col(c) / part[c] for c in MEASURES if part[c]))
    # At most len(MEASURES) * shards * PARTS groups are this large.
    large = (measured.groupBy("group").agg(*sums).where(filled > 1 / PARTS)
             .select("group", F.when(filled > 1, shards).otherwise(1).alias("pieces")))
    piece = F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(shards * PARTS))).otherwise(
        F.pmod(F.xxhash64("id"), "pieces"))
    bundled = measured.join(F.broadcast(large), "group", "left").select(
        "id", "size", "tokens", "rows", "text_crc32", F.when(F.col("pieces").isNotNull(), F.col("group")).alias("alone"),
        piece.cast("int").alias("piece"))
    bundles = sorted(bundled.groupBy("alone", "piece").agg(*sums).collect(), key=lambda b: (b.alone or 0, b.piece))
    found = pack(np.array([[b[c] for c in MEASURES] for b in bundles], float).reshape(-1, len(MEASURES)), shards)
    places = docs.sparkSession.createDataFrame(
        [(b.alone, b.piece, int(shard)) for b, shard in zip(bundles, found)], "alone long, piece int, shard int")
    same = F.col("b.alone").eqNullSafe(F.col("p.alone")) & (F.col("b.piece") == F.col("p.piece"))
    placed = bundled.alias("b").join(F.broadcast(places).alias("p"), same).select(
        "id", "size", "tokens", "text_crc32", "shard", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(CELLS)).alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "cell").agg(F.count("*").alias("n")).select(
        "shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size", "tokens")
    return placed.withColumn("place", F.row_number().over(order)).join(F.broadcast(starts), ["shard", "cell"]).select(
        F.col("id").alias(id_column), "size", "tokens", "text_crc32", "shard",
        (F.col("start") + F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents as one folder for each shard, with their slots.

    Ids must not repeat.  A shard is written by many tasks at once; sort by slot when reading it.
    """
    (docs.drop("shard", "slot").join(placed.select(id_column, "shard", "slot"), id_column)
     .write.partitionBy("shard").parquet(path))
