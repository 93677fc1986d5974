"""Exact top-k search by inner product, by histogram selection.

Every query is scored against every candidate, in blocks of vectors.  The scores
themselves are never kept.  A first pass counts them in wide bins, a second pass
splits the bin that holds a query's k-th best score into single values.  The last
pass returns only the candidates that reach that score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyweave.llm.tables import stored

SCALE = 256
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
WIDE_BITS = 10


def _blocks(rows: DataFrame, per_block: int, name: str) -> DataFrame:
    """Pack vectors of equal length into blocks (length, block, ids, vectors)."""
    numbered = stored(rows.withColumn("place", F.monotonically_increasing_id()), name)
    block = F.struct(F.size("vector").alias("length"), F.shiftright("place", 33).alias("part"),
                     F.floor((F.col("place") % (1 << 33)) / per_block).alias("n"))
    return (numbered.groupBy(block.alias("block")).agg(
                F.first(F.size("vector")).alias("length"), F.collect_list("id").alias("ids"),
                F.flatten(F.collect_list("vector")).alias("values"))
            .select("length", "block", "ids", "values"))


def _scores(row_batch: pa.RecordBatch, i: int):
    """(query ids, candidate ids, scores) of one pair of blocks; whole numbers, exact."""
    def vectors(side):
        ids = row_batch.column(f"{side}_ids")[i].values.to_numpy()
        values = row_batch.column(f"{side}_values")[i].values.to_numpy().astype(np.float64)
        return ids, values.reshape(len(ids), -1)
    queries, a = vectors("query")
    candidates, b = vectors("other")
    if max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * a.shape[1] < 2**53:
        scores = (a @ b.T).astype(np.int64)
    else:
        scores = a.astype(np.int64) @ b.astype(np.int64).T
    own = queries[:, None] == candidates[None, :]
    return queries, candidates, scores, own


def _histogram(k: int, bits: int, bounded: bool):
    """Count scores by bin, from each query's highest bin down to its k-th best in the block."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                queries, _, scores, own = _scores(batch, i)
                if bounded:
                    floors = batch.column("floors")[i].values.to_numpy()
                    own |= scores < floors[:, None]
                lowest = np.iinfo(np.int64).min
                scores = np.where(own, lowest, scores)
                top = min(k, scores.shape[1])
                kth = np.partition(scores, scores.shape[1] - top, axis=1)[:, scores.shape[1] - top]
                row, column = np.nonzero((scores >> bits >= (kth >> bits)[:, None]) & (scores != lowest))
                if not len(row):
                    continue
                bins = np.stack([row, scores[row, column] >> bits])
                (row, value), counts = np.unique(bins, axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[row]), pa.array(value), pa.array(counts.astype(np.int64))],
                    ["query_id", "bin", "n"])
    return run


def _reaching(k: int):
    """The candidates that reach each query's floor; of equal scores the k smallest ids."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                queries, candidates, scores, own = _scores(batch, i)
                floors = batch.column("floors")[i].values.to_numpy()
                row, column = np.nonzero((scores >= floors[:, None]) & ~own)
                found = scores[row, column]
                order = np.lexsort((candidates[column], -found, row))
                row, column, found = row[order], column[order], found[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                keep = place < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[row[keep]]), pa.array(candidates[column[keep]]), pa.array(found[keep])],
                    ["query_id", "id", "score"])
    return run


def _kth_bin(counts: DataFrame, k: int) -> DataFrame:
    """The bin that holds each query's k-th best score, or its lowest bin."""
    total = counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
    down = Window.partitionBy("query_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    above = total.withColumn("above", F.coalesce(F.sum("n").over(down), F.lit(0)))
    return above.where(F.col("above") < k).groupBy("query_id").agg(F.min("bin").alias("bin"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The k best other vectors of every query vector by inner product.

    Components become floor(256 * x) first, so scores are whole numbers.  Returns
    (query_id, rank, id, score); ties go to the smaller id.  Vectors that are null,
    empty or hold null or non-finite components take no part, and vectors of
    different lengths aren't compared.  Ids are whole numbers and don't repeat.
    """
    value = F.col(vector_column)
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = (vectors.where(sound & (F.size(value) > 0))
            .select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks")))
    queries = _blocks(rows.where("asks").select("id", "vector"), QUERY_BLOCK, "query-vectors")
    queries = stored(queries.toDF("length", "query_block", "query_ids", "query_values"), "query-blocks")
    others = stored(_blocks(rows.select("id", "vector"), CANDIDATE_BLOCK, "vectors")
                    .toDF("length", "other_block", "other_ids", "other_values"), "vector-blocks")

    def paired(asking: DataFrame) -> DataFrame:
        return others.join(asking, "length").repartition(F.xxhash64("other_block", "query_block"))

    def with_floors(bins: DataFrame, bits: int) -> DataFrame:
        asked = queries.select("query_block", F.posexplode("query_ids").alias("at", "query_id"))
        floor = F.coalesce(F.shiftleft("bin", bits), F.lit(0)).alias("floor")
        floors = (asked.join(bins, "query_id", "left").select("query_block", "at", floor)
                  .groupBy("query_block").agg(F.sort_array(F.collect_list(F.struct("at", "floor"))).alias("floors"))
                  .select("query_block", F.col("floors.floor").alias("floors")))
        return stored(queries.join(floors, "query_block"), "query-floors")

    shape = "query_id long, bin long, n long"
    wide = _kth_bin(paired(queries).mapInArrow(_histogram(k, WIDE_BITS, False), shape), k)
    narrow = _kth_bin(paired(with_floors(wide, WIDE_BITS)).mapInArrow(_histogram(k, 0, True), shape), k)
    found = paired(with_floors(narrow, 0)).mapInArrow(_reaching(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
