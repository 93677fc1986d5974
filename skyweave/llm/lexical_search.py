"""Ranked search for texts by the words they share with a query, over strata of equal length.

A document's length enters its score only through a whole number m, the normaliser.
The index keeps documents of equal m together as a stratum, and a stratum's postings by
term and by how often the term occurs (tf).  All postings of one tf in a stratum add the
same impact to a score, so it is worked out once for them.  The last posting of a term
has its highest tf and so bounds what the term can add there.  A query visits strata by
falling bound and stops at the first that can't reach its results so far.

Only terms that some query asks for are indexed.  Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave.llm.tables import stored
from skyweave.llm.text_arrays import slices, split_words

BEST = 10
# Bytes of query text that are searched for in one pass over the index.
QUERY_BYTES = 4 << 20
POSTINGS_AT_ONCE = 1 << 20
BOUNDS_AT_ONCE = 1 << 22

# Terms are made of ASCII letters and digits and of everything beyond ASCII.
_BETWEEN = np.ones(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _BETWEEN[_first:_last + 1] = False


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash) of every term of some texts, and each text's number of terms."""
    texts = split_words(column, _BETWEEN)
    counts = np.diff(texts.word_bounds)
    return np.repeat(np.arange(len(counts)), counts), texts.word_hashes(lower=True), counts


class Queries:
    """Some queries: their ids, each one's distinct terms, and all terms in order."""

    def __init__(self, ids: list, texts: list):
        self.ids = sorted(set(ids), key=lambda i: (i is not None, i))
        place = {id_: i for i, id_ in enumerate(self.ids)}
        row, terms, _ = _terms(pa.array([(t or "").encode() for t in texts], pa.binary()))
        self.vocabulary, term = np.unique(terms, return_inverse=True)
        query = np.array([place[i] for i in ids], int)[row]
        # Query by query, each term once, whichever of the query's rows it is from.
        pairs = np.unique(query * max(len(self.vocabulary), 1) + term)
        self.query, self.term = np.divmod(pairs, max(len(self.vocabulary), 1))
        self.asked, self.starts = np.unique(self.query, return_index=True)
        self.terms = dict(zip(self.asked.tolist(), np.split(self.term, self.starts[1:])))


def index_terms(docs: DataFrame, vocabulary: np.ndarray, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """(id, n, terms, tfs) of every text: all its terms counted, and those of the vocabulary."""
    def run(batches):
        for part in slices(batches, "text"):
            owner, hashes, counts = _terms(part.column("text"))
            at = np.searchsorted(vocabulary, hashes)
            asked = np.flatnonzero(np.append(vocabulary, np.uint64(0))[at] == hashes)
            asked = asked[at[asked] < len(vocabulary)]
            found, tfs = np.unique(owner[asked] * len(vocabulary) + at[asked], return_counts=True)
            ends = pa.array(np.searchsorted(found, np.arange(part.num_rows + 1) * len(vocabulary)), pa.int32())
            terms = found % max(len(vocabulary), 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(tfs, pa.int32()))], ["id", "n", "terms", "tfs"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, n long, terms array<int>, tfs array<int>")


class Strata:
    """Postings of some documents by stratum, term and tf, with the value that each adds."""

    def __init__(self, rows: pa.Table, weights: np.ndarray):
        flat = lambda column: rows.column(column).combine_chunks().flatten().to_numpy()
        self.ids, m = rows.column("id").to_numpy(), rows.column("m").to_numpy()
        self.normalisers, stratum = np.unique(m, return_inverse=True)
        lengths = rows.column("terms").combine_chunks().value_lengths().to_numpy()
        doc, term, tf = np.repeat(np.arange(len(m)), lengths), flat("terms"), flat("tfs").astype(np.int64)
        most = int(tf.max(initial=0)) + 1
        key = (stratum[doc] * len(weights) + term) * most + tf
        order = np.argsort(key)
        self.doc, key = doc[order], key[order]
        stratum_term, tf = np.divmod(key, most)
        equal, same = np.unique(stratum_term // len(weights) * most + tf, return_inverse=True)
        tf = equal % most
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * self.normalisers[equal // most])
        self.value = weights[stratum_term % len(weights)] * impact[same]
        lists = np.arange(len(self.normalisers) * len(weights) + 1)
        self.ends = np.searchsorted(stratum_term, lists)
        size = np.diff(self.ends)
        last = np.append(self.value, 0)[self.ends[1:] - 1]
        self.bounds = np.where(size > 0, last, 0).reshape(len(self.normalisers), len(weights))

    def scores(self, stratum: int, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a stratum with any of the terms, and their scores."""
        lists = stratum * self.bounds.shape[1] + terms
        places = [slice(a, b) for a, b in zip(self.ends[lists].tolist(), self.ends[lists + 1].tolist()) if a < b]
        docs = np.concatenate([self.doc[p] for p in places])
        found, place = np.unique(docs, return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, place, np.concatenate([self.value[p] for p in places]))
        return self.ids[found], total


def _visit(strata: Strata, queries: Queries, best: dict, most: int) -> None:
    """Bring each query's best documents up to date with some strata."""
    if not len(queries.term):
        return
    reach = np.add.reduceat(strata.bounds[:, queries.term], queries.starts, axis=1)
    for column, query in enumerate(queries.asked.tolist()):
        mine = best.setdefault(query, [])
        for stratum in np.argsort(-reach[:, column], kind="stable").tolist():
            least = mine[0][0] if len(mine) == most else 1
            if reach[stratum, column] < least:
                break
            ids, scores = strata.scores(stratum, queries.terms[query])
            good = scores >= least
            ids, scores = ids[good], scores[good]
            for i in np.lexsort((ids, -scores))[:most].tolist():
                entry = (int(scores[i]), -int(ids[i]))
                if len(mine) < most:
                    heapq.heappush(mine, entry)
                else:
                    heapq.heappushpop(mine, entry)


def _search(index: DataFrame, queries: Queries, weights: np.ndarray, most: int) -> DataFrame:
    """Each task's best documents for every query."""
    def run(batches):
        best, rows, postings, strata = {}, [], 0, 0
        strata_at_once = max(1, BOUNDS_AT_ONCE // max(len(queries.term), len(weights), 1))
        for batch in batches:
            for at in range(0, batch.num_rows, strata_at_once):
                part = batch.slice(at, strata_at_once)
                rows.append(part)
                postings += len(part.column("terms").flatten())
                strata += len(part.column("m").unique())
                if postings >= POSTINGS_AT_ONCE or strata >= strata_at_once:
                    _visit(Strata(pa.Table.from_batches(rows), weights), queries, best, most)
                    rows, postings, strata = [], 0, 0
        if rows:
            _visit(Strata(pa.Table.from_batches(rows), weights), queries, best, most)
        found = [(queries.ids[query], -doc, score) for query, mine in best.items() for score, doc in mine]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["item", "doc", "score"])

    return index.mapInArrow(run, "item long, doc long, score long")


def _best_documents(docs: DataFrame, queries: Queries, most: int, id_column: str, text_column: str) -> DataFrame:
    counted = stored(index_terms(docs, queries.vocabulary, id_column, text_column), "counted-terms")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.full(max(len(queries.vocabulary), 1), 0, np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    m = F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms}L")
    # A stratum of very many documents is dealt to several tasks by document id.
    index = (counted.where(F.size("terms") > 0).select("id", m.alias("m"), "terms", "tfs")
             .repartitionByRange("m", "id").sortWithinPartitions("m"))
    return _search(index, queries, weights, most)


def best_documents(docs: DataFrame, items: DataFrame, most: int = BEST, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that score highest for each item's text.

    A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))), with df of N non-empty documents
    holding it.  A document of n terms has m = 10 + 90 n / (average n), and gets for each
    term of the item its weight times 10^9 tf / (1000 tf + 8 m), all rounded down.

    Returns (item, rank, id, score) for scores above 0, equal scores by rising id.  Items
    and documents without terms give no rows.  Rows that repeat an item's id are one item
    with the terms of all, a null id included; document ids are whole numbers and don't
    repeat.  Other columns are ignored.  Items are searched for in blocks of limited size.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_column).cast("long").alias("id"), F.col(item_text).alias("text"))
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // QUERY_BYTES
    found = spark.createDataFrame([], "item long, doc long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        queries = Queries([r.id for r in rows], [r.text for r in rows])
        found = found.unionByName(_best_documents(docs, queries, most, id_column, text_column))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")
