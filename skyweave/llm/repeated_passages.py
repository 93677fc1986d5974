"""Removing passages that an earlier document already has, by recompression.

Words are renamed in rounds.  A symbol's name decides whether it may stand left or
right in a pair, and each left symbol followed by a right one is replaced by the
name of the pair.  Names are 64-bit hashes, so tasks agree on them without an
exchange, and equal passages get equal symbols but for a few at their ends.  Runs
of one word never pair up, since a run's length may differ beyond the passage.

Every window of words is filed under one symbol inside it, which depends on the
window's words alone.  Only windows whose symbol occurs in several documents can
be repeats, and only those are compared, by a 64-bit hash of each window's words.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.llm.tables import stored
from skyweave.llm.text_arrays import add_up, mix, random_odd, slices, span_hashes, split_words

WINDOW = 13
ROUNDS = 2
NAMED_TOGETHER = 3
MARKS_AT_ONCE = 1 << 20
# Text behind one bucket of keys or documents, so that what a task holds doesn't grow with the input.
BUCKET_BYTES = 8 << 20

_FACTOR = random_odd(1, 31)[0]


def _symbols(words: np.ndarray, place: np.ndarray, text: np.ndarray, reach: int):
    """Names after all rounds, and the first and last word place that each depends on."""
    name, low, high = words, place, place
    for _ in range(ROUNDS):
        left = (name >> np.uint64(40)) & np.uint64(1) == 0
        joined = text[1:] == text[:-1]
        pair = np.append(joined & left[:-1] & ~left[1:], False)
        # An unpaired symbol depends on the neighbour it didn't pair with, or on the text's end.
        after = np.where(np.append(joined, False), np.append(high[1:], 0), high + reach)
        before = np.where(np.insert(joined, 0, False), np.insert(low[:-1], 0, 0), low - reach)
        name = np.where(pair, mix(name * _FACTOR + np.append(name[1:], np.uint64(0))), name)
        low, high = np.where(left, low, before), np.where(left, after, high)
        keep = np.insert(~pair[:-1], 0, True)
        name, low, high, text = name[keep], low[keep], high[keep], text[keep]
    return name, low, high


def file_windows(column: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, symbol, hash) of every window of words of some texts."""
    texts = split_words(column)
    words, counts = texts.word_hashes(), np.diff(texts.word_bounds)
    starts, owner = texts.owners(window)
    if not len(starts):
        return owner, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = span_hashes(words, starts, starts + window)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) + text * 4 * window
    name, low, high = _symbols(words, place, text, window)
    together = max(len(name) - NAMED_TOGETHER + 1, 0)
    names = name[:together]
    for i in range(1, NAMED_TOGETHER):
        names = mix(names * _FACTOR + name[i:i + together])
    low, high = low[:together], high[NAMED_TOGETHER - 1:]
    first = np.searchsorted(low, place[starts])
    count = np.searchsorted(high, place[starts] + window - 1, "right") - first
    # The least name inside the window; without one, the window stands for itself.
    symbol, least, span = hashes.copy(), names, 1
    while span <= count.max(initial=0):
        fits = np.flatnonzero((count >= span) & (count < 2 * span))
        symbol[fits] = np.minimum(least[first[fits]], least[first[fits] + count[fits] - span])
        least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
        span *= 2
    return owner, symbol, hashes


MARKS = "bucket int, known boolean, ids array<long>, counts array<int>, keys array<long>"


def _lists(bucket: np.ndarray, known: bool, ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket: ids, how many keys each has, and the keys."""
    order = np.lexsort((ids, bucket))
    bucket, ids, keys = bucket[order], ids[order], keys[order]
    rows, at = np.unique(bucket, return_index=True)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(ids) != 0) | (np.diff(bucket) != 0)])[:len(ids)])
    key_ends, id_ends = np.append(at, len(ids)), np.append(np.searchsorted(new, at), len(new))
    lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
    return pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int32()), pa.array(np.full(len(rows), known)), lists(id_ends, ids[new]),
         lists(id_ends, np.diff(np.append(new, len(ids))).astype(np.int32)), lists(key_ends, keys.view(np.int64))],
        ["bucket", "known", "ids", "counts", "keys"])


def _marks(pending: list, buckets: int, all_holders: bool, turn: int):
    """Send each key with its first document; the other documents have their answer here."""
    ids, keys = (np.concatenate(part) for part in zip(*pending))
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    distinct = np.concatenate([[True], (np.diff(ids) != 0) | (keys[1:] != keys[:-1])])[:len(ids)]
    ids, keys = ids[distinct], keys[distinct]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(ids)]
    known = ~first
    if all_holders:
        known[:-1] |= ~first[1:]
    if first.any():
        yield _lists((keys[first] % np.uint64(buckets)).astype(np.int32), False, ids[first], keys[first])
    if known.any():
        yield _lists(np.full(int(known.sum()), turn % buckets, np.int32), True, ids[known], keys[known])


def _mark(buckets: int, all_holders: bool, keys_of):
    def run(batches):
        pending, held, turn = [], 0, 0
        for part in slices(batches, "text"):
            owner, keys = keys_of(part)
            pending.append((part.column("id").to_numpy()[owner], keys))
            held, turn = held + len(keys), turn + 1 + int(part.column("id")[0].as_py() or 0)
            if held >= MARKS_AT_ONCE:
                yield from _marks(pending, buckets, all_holders, turn)
                pending, held = [], 0
        if held:
            yield from _marks(pending, buckets, all_holders, turn)
    return run


def _pairs(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and keys of a bucket's rows, one id for each key."""
    flat = lambda column: bucket.column(column).combine_chunks().flatten().to_numpy()
    return np.repeat(flat("ids"), flat("counts")), flat("keys")


def _answer(buckets: int, all_holders: bool):
    """Of one bucket's keys, those that several documents hold, for each document.

    Without ``all_holders`` the key's first document gets no answer.  Answers are packed
    into one row for each bucket of documents that they go to.
    """
    def run(bucket: pa.Table) -> pa.Table:
        bucket = bucket.combine_chunks()
        ids, keys = _pairs(bucket)
        sizes = bucket.column("keys").combine_chunks().value_lengths().to_numpy()
        known = np.repeat(bucket.column("known").to_numpy(), sizes)
        order = np.lexsort((ids, keys, known))
        ids, keys, known = ids[order], keys[order], known[order]
        again = np.concatenate([[False], (keys[1:] == keys[:-1]) & ~known[1:] & (ids[1:] != ids[:-1])])[:len(ids)]
        # Equal keys lie together by rising id, so all after the first follow an equal key.
        found = again | known
        if all_holders:
            found[:-1] |= again[1:]
        ids, keys = ids[found], keys[found]
        goal = mix(ids.astype(np.uint64)) % np.uint64(buckets)
        return pa.Table.from_batches([_lists(goal.astype(np.int32), True, ids, keys)])
    return run


def _by_document(bucket: pa.Table) -> pa.Table:
    """All answers that one bucket of documents got, one row for each document."""
    ids, keys = _pairs(bucket.combine_chunks())
    order = np.argsort(ids, kind="stable")
    owners, at = np.unique(ids[order], return_index=True)
    return pa.table({"id": owners, "keys": pa.ListArray.from_arrays(
        pa.array(np.append(at, len(ids)), pa.int32()), pa.array(keys[order]))})


def _shared(texts: DataFrame, buckets: int, all_holders: bool, keys_of) -> DataFrame:
    """(id, keys): the keys of each text that other texts have too."""
    marks = texts.mapInArrow(_mark(buckets, all_holders, keys_of), MARKS)
    return (marks.groupBy("bucket").applyInArrow(_answer(buckets, all_holders), MARKS)
            .groupBy("bucket").applyInArrow(_by_document, "id long, keys array<long>"))


def _keys(part: pa.RecordBatch, row_owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the ``keys`` of their own row."""
    lists = part.column("keys")
    mine = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy())
    own = lambda row, key: mix(key ^ (row.astype(np.uint64) + np.uint64(1)) * _FACTOR)
    return np.isin(own(row_owner, values), own(mine, lists.flatten().to_numpy().view(np.uint64)))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove every word inside a word window that a document with a smaller id has too.

    Windows are judged on the given texts, not on what is left of them.  Returns
    (id, n_words, n_removed, kept_text, kept_sha256), with the kept words joined by
    single spaces.  Null texts have no words.  Ids are whole numbers and don't
    repeat; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))

    def symbols(part):
        owner, symbol, _ = file_windows(part.column("text"), window)
        new = np.concatenate([[True], (symbol[1:] != symbol[:-1]) | (owner[1:] != owner[:-1])])[:len(owner)]
        return owner[new], symbol[new]

    def windows(part):
        owner, symbol, hashes = file_windows(part.column("text"), window)
        suspect = _keys(part, owner, symbol)
        return owner[suspect], hashes[suspect]

    def remove(batches):
        for part in slices(batches, "text"):
            texts = split_words(part.column("text"))
            starts, owner = texts.owners(window)
            covered = np.zeros(len(texts.starts) + 1, np.int64)
            if part.column("keys").null_count < part.num_rows:
                hashes = span_hashes(texts.word_hashes(), starts, starts + window)
                repeated = starts[_keys(part, owner, hashes)]
                np.add.at(covered, repeated, 1)
                np.add.at(covered, repeated + window, -1)
            kept = np.cumsum(covered)[:-1] == 0
            bounds = texts.word_bounds
            left = [b" ".join(compress((text.as_py() or b"").split(), kept[bounds[i]:bounds[i + 1]]))
                    for i, text in enumerate(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(bounds), pa.int64()), pa.array(add_up(~kept, bounds), pa.int64()),
                 pa.array(left, pa.binary()), pa.array([hashlib.sha256(x).hexdigest() for x in left])],
                ["id", "n_words", "n_removed", "kept", "kept_sha256"])

    result = "id long, n_words long, n_removed long, kept binary, kept_sha256 string"
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    suspects = stored(texts.join(_shared(texts, buckets, True, symbols), "id"), "texts-with-shared-symbols")
    repeats = _shared(suspects, buckets, False, windows)
    cut = suspects.select("id", "text").join(repeats, "id").mapInArrow(remove, result)
    whole = texts.withColumn("keys", F.lit(None).cast("array<long>")).mapInArrow(remove, result)
    both = whole.join(cut.select("id", *(F.col(c).alias(f"cut_{c}") for c in ("n_removed", "kept", "kept_sha256"))),
                      "id", "left")
    return both.select(F.col("id").alias(id_column), "n_words",
                       F.coalesce("cut_n_removed", "n_removed").alias("n_removed"),
                       F.coalesce("cut_kept", "kept").cast("string").alias("kept_text"),
                       F.coalesce("cut_kept_sha256", "kept_sha256").alias("kept_sha256"))
