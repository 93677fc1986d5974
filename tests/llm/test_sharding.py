"""Shards of documents: even in every measure, gapless, groups of equal texts kept together."""

import collections
import random
import zlib

import numpy as np
import pytest

from skyweave.llm.sharding import pack, place_in_shards

DOCS = "doc_id long, text string, shard string, size int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of very different lengths; a third of the rows are copies of one."""
    pick = random.Random(3)
    texts = [None, None, "", "é " * 700, *["copied text"] * 300, *["twice"] * 2]
    texts += [" ".join("w" * pick.randint(1, 9) for _ in range(pick.choice([3, 20, 200]))) for _ in range(600)]
    return [(i, text, "x", 3) for i, text in enumerate(texts)]


def test_shards_are_even_and_gapless(spark, rows):
    placed = place_in_shards(spark.createDataFrame(rows, DOCS).repartition(3), 8).collect()
    texts = {doc_id: text or "" for doc_id, text, *_ in rows}
    assert len(placed) == len(rows)
    totals = collections.defaultdict(lambda: np.zeros(3))
    slots = collections.defaultdict(list)
    homes = collections.defaultdict(set)
    for r in placed:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.tokens) == (len(data) + 1, zlib.crc32(data), len(data.split()))
        totals[r.shard] += (r.size, r.tokens, 1)
        slots[r.shard].append(r.slot)
        homes[rows[r.doc_id][1]].add(r.shard)
    assert sorted(totals) == list(range(8))
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    sums = np.array(list(totals.values()))
    assert (sums.max(axis=0) < np.array([1.01, 1.1, 1.1]) * sums.min(axis=0)).all()
    # Only the group that no shard has room for is split.
    assert {text for text, shards in homes.items() if len(shards) > 1} == {"copied text"}


def test_reruns_agree_and_odd_tables_work(spark, rows):
    found = lambda parts: sorted(map(tuple, place_in_shards(spark.createDataFrame(rows, DOCS).repartition(parts)).collect()))
    assert found(1) == found(5)
    assert place_in_shards(spark.createDataFrame([], DOCS)).count() == 0
    repeated = place_in_shards(spark.createDataFrame([(1, None, None, None)] * 40, DOCS), 4).collect()
    assert sorted(r.slot for r in repeated) == list(range(40))


def test_packing_fills_what_a_shard_lacks():
    # Two vectors of bytes alone and two of rows alone: each shard gets one of either kind.
    found = pack(np.array([[4.0, 0], [4, 0], [0, 9], [0, 9]]), 2, (1, 1))
    assert found[0] != found[1] and found[2] != found[3]
