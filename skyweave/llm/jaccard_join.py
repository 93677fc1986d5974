"""Near-duplicate groups: an exact Jaccard join on word shingles by token groups.

1. Each text becomes its set of distinct shingles.  Texts with equal sets form
   one class; the steps below see one member of each.
2. A sketch of 128 min-wise hashes per set finds similar texts.  Texts that agree in
   one of 32 runs of four hashes share a bucket.  If three fifths of two sketches
   agree, both texts belong to one family.  Each text is first tested against the
   smallest of its bucket.  Where that leaves a bucket in several families, every
   text outside the largest of them is tested against the whole bucket, so all pairs
   that could still join two families are seen.  A pair of sets at 80 % shares no
   bucket, or fails the test, with a chance of about one in ten million.
3. A family is cut into groups of bounded size.  A group holds the union of its
   members' shingles with their members.  A text whose overlap with that union
   is too small to reach the threshold is ruled out in one comparison; the group
   is opened only for the others, whose exact overlaps decide.

Nothing emits all pairs of a group: a group returns one link per text at most.
Large families are held together by a few leaders which every group sees, and only
texts that stay outside the largest component are compared with the other groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.llm.recent import free_worker
from skyweave.llm.tables import split_by_marks, stored
from skyweave.llm.text_arrays import mix, random_odd, slices, span_hashes, split_words
from skyweave.operators.neighbors import connected_components

SHINGLE = 5
HASHES = 128
ALIKE = 77
GROUP_TEXTS = 256
GROUP_SHINGLES = 1 << 20
LEADERS = 16
BUCKET_TEXTS = 1024
COLUMNS = 4096

_FLIPS, _FACTORS = random_odd(HASHES, 5), random_odd(HASHES, 11)


def shingle_sets(column: pa.Array, words: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, letters A-Z in lower case.

    A text with fewer words has its whole word sequence as the only shingle.
    """
    texts = split_words(column)
    hashes = texts.word_hashes(lower=True)
    starts, _ = texts.owners(words)
    all_spans = span_hashes(hashes, starts, starts + words)
    counts = np.diff(texts.word_bounds)
    ends = np.cumsum(np.maximum(counts - words + 1, 0))
    out = []
    for i, count in enumerate(counts):
        if 0 < count < words:
            bounds = texts.word_bounds[i:i + 2]
            out.append(span_hashes(hashes, bounds[:1], bounds[1:]))
        else:
            out.append(np.unique(all_spans[ends[i - 1] if i else 0:ends[i]]))
    return out


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Min-wise hashes of 32 bits, two in each number."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), COLUMNS):
        part = (shingles[None, at:at + COLUMNS] ^ _FLIPS[:, None]) * _FACTORS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int64)


def _sketches(batches):
    free_worker()
    for part in slices(batches, "text"):
        sets = shingle_sets(part.column("text"))
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        bands = [sketch(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "digest", "bands"])


def _alike(batches):
    """Keep pairs whose sketches agree in enough places."""
    for batch in batches:
        if batch.num_rows:
            a, b = (batch.column(c).flatten().to_numpy(zero_copy_only=False).view(np.uint32)
                    .reshape(batch.num_rows, -1) for c in ("a_bands", "b_bands"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= ALIKE))


def _alike_between(group: pa.Table) -> pa.Table:
    """Pairs of an asking and an asked text with different labels whose sketches agree.

    An asking text is paired with one text of each label at most.
    """
    ids, labels, asks = (group.column(c).to_numpy() for c in ("id", "label", "asks"))
    sketches = group.column("bands").combine_chunks().flatten().to_numpy().view(np.uint32).reshape(len(ids), -1)
    asked = np.flatnonzero(~asks)
    out = []
    for i in np.flatnonzero(asks):
        others = asked[labels[asked] != labels[i]]
        alike = others[(sketches[others] == sketches[i]).sum(axis=1) >= ALIKE]
        out += [(ids[i], ids[alike[at]]) for at in np.unique(labels[alike], return_index=True)[1]]
    a, b = zip(*out) if out else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set of its component within the group.

    Sets link when 100 * intersection >= percent * union.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[token] > 1
    # The bound: what a set has in common with the union of the others.
    bound = np.bincount(owner[shared], minlength=len(sets))
    opened = 100 * bound >= percent * sizes
    keep = shared & opened[owner]
    owner, token = owner[keep], np.unique(token[keep], return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    rows = np.flatnonzero(opened)
    place = np.cumsum(opened) - 1
    common = np.zeros((len(rows), len(rows)), np.float64)
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, COLUMNS):
        a, b = np.searchsorted(token, (first, first + COLUMNS))
        held = np.zeros((len(rows), COLUMNS), np.float32)
        held[place[owner[a:b]], token[a:b] - first] = 1
        common += held @ held.T
    union = sizes[rows][:, None] + sizes[rows][None, :] - common
    links = 100 * common >= percent * union
    label = np.arange(len(sets))
    for i in range(len(rows)):
        if label[rows[i]] == rows[i]:
            reached, edge = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
            edge[i] = True
            while edge.any():
                reached |= edge
                edge = links[edge].any(axis=0) & ~reached
            label[rows[reached]] = rows[i]
    return label


def _group_links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group.column("id").to_numpy()
        sets = []
        for part in slices(iter(group.to_batches()), "text"):
            sets += shingle_sets(part.column("text"))
        first = linked(sets, percent)
        moved = first != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[moved], pa.int64()), "b": pa.array(ids[first[moved]], pa.int64())})
    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Group texts that chains of similar texts connect.

    Two texts link when their shingle sets share at least ``percent`` % of their
    union.  Returns (id, n_shingles, component_id), where component_id is the
    smallest id that links reach.  Null, empty and wordless texts have no
    shingles and link with nothing.  Ids are whole numbers and don't repeat;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    found = stored(texts.mapInArrow(
        _sketches, "id long, n_shingles long, digest binary, bands array<long>"), "shingle-sketches")
    # Stored, so that Spark can split the join when one text has very many copies.
    copied = stored(found.where("digest is not null").groupBy("digest")
                    .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "copied-texts")
    # Sketches are large, so those of texts without copies stay where they are.
    twins, single = split_by_marks(found, "digest", copied)
    members = stored(twins.join(copied, "digest", "left").unionByName(single, allowMissingColumns=True).select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"), "bands"), "text-classes")
    distinct = members.where("id = first and n_shingles > 0")

    links = _links(texts, distinct, percent)
    labels = connected_components(links).select(F.col("vertex").alias("first"), "label")
    return members.drop("bands").join(labels, "first", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("label", "first").alias("component_id"))


def _links(texts: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect exactly the texts that similar texts connect."""
    families = stored(_families(distinct), "text-families")
    # Few texts have similar ones, so the others needn't be shuffled.
    texts, _ = split_by_marks(texts, "id", families)
    placed = families.join(texts, "id")
    leads = (F.col("groups") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("texts")) < LEADERS)
    own = F.array(F.col("group").cast("long"))
    placed = placed.withColumn("group", F.explode(
        F.when(leads, F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).otherwise(own)))
    inside = stored(placed.groupBy("family", "group").applyInArrow(_group_links(percent), "a long, b long"),
                    "group-links")

    wide = families.where("groups > 1")
    if wide.isEmpty():
        return inside
    labels = connected_components(inside).select(F.col("vertex").alias("id"), "label")
    wide = wide.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    core = (wide.groupBy("family", "label").count().groupBy("family")
            .agg(F.max_by("label", F.struct("count", "label")).alias("core")))
    wide = stored(wide.join(core, "family"), "wide-families")
    outside = wide.where("label != core")
    rooms = outside.groupBy("family").agg(F.ceil(F.count("*") / GROUP_TEXTS).alias("rooms"))
    asking = (outside.join(rooms, "family")
              .withColumn("room", F.pmod(F.xxhash64("id", F.lit(2)), "rooms"))
              .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))))
    asked = (wide.join(rooms, "family").withColumn("group", F.col("group").cast("long"))
             .withColumn("room", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rooms") - 1))))
    columns = ["id", "family", "group", "room"]
    met = asking.select(columns).unionByName(asked.select(columns)).distinct().join(texts, "id")
    across = met.groupBy("family", "group", "room").applyInArrow(_group_links(percent), "a long, b long")
    return inside.unionByName(stored(across, "family-links"))


def _families(distinct: DataFrame) -> DataFrame:
    """(id, family, texts, groups, group) of the texts that have similar ones."""
    runs = F.transform(F.sequence(F.lit(0), F.lit(HASHES // 4 - 1)),
                       lambda i: F.xxhash64(i, F.get("bands", 2 * i), F.get("bands", 2 * i + 1)))
    buckets = distinct.select("id", F.explode(runs).alias("bucket"))
    leaders = (buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.max("id").alias("last"))
               .where("b < last").drop("last"))
    # Stored, so that Spark can split the joins when very many texts share a bucket.
    shared = stored(buckets.join(leaders, "bucket"), "shared-buckets")
    held, _ = split_by_marks(distinct.select("id", "bands"), "id", shared)
    pairs = shared.where("id > b").select(F.col("id").alias("a"), "b").distinct()
    pairs = stored(pairs.join(held.toDF("a", "a_bands"), "a").join(held.toDF("b", "b_bands"), "b")
                   .mapInArrow(_alike, "a long, b long"), "leader-pairs")
    pairs = pairs.unionByName(_pairs_between(shared.select("id", "bucket"), held, connected_components(pairs)))
    family = connected_components(pairs).select(F.col("vertex").alias("id"), F.col("label").alias("family"))
    sizes = (family.join(distinct.select("id", "n_shingles"), "id").groupBy("family")
             .agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles")))
    groups = F.greatest(F.ceil(F.col("texts") / GROUP_TEXTS), F.ceil(F.col("shingles") / GROUP_SHINGLES))
    return (family.join(sizes.select("family", "texts", groups.alias("groups")), "family")
            .withColumn("group", F.pmod(F.xxhash64("id"), "groups")))


def _pairs_between(shared: DataFrame, held: DataFrame, labels: DataFrame) -> DataFrame:
    """Alike texts (a, b) of one bucket that have different labels so far."""
    placed = (shared.join(labels.select(F.col("vertex").alias("id"), "label"), "id", "left")
              .withColumn("label", F.coalesce("label", "id")))
    counts = placed.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = (counts.groupBy("bucket")
             .agg(F.max_by("label", F.struct("n", "label")).alias("core"), F.sum("n").alias("texts"),
                  F.max("n").alias("inside"), F.count("*").alias("labels")).where("labels > 1")
             .select("bucket", "core", F.ceil(F.col("texts") / BUCKET_TEXTS).alias("parts"),
                     F.ceil((F.col("texts") - F.col("inside")) / BUCKET_TEXTS).alias("rooms")))
    met = stored(placed.join(mixed, "bucket"), "mixed-buckets")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(n))
    asking = met.where("label != core").withColumn("room", own("rooms", 3)).withColumn("part", every("parts"))
    asked = met.withColumn("part", own("parts", 4)).withColumn("room", every("rooms"))
    columns = ["id", "label", "bucket", "room", "part"]
    both = (asking.select(*columns, F.lit(True).alias("asks"))
            .unionByName(asked.select(*columns, F.lit(False).alias("asks"))).join(held, "id"))
    return stored(both.groupBy("bucket", "room", "part").applyInArrow(_alike_between, "a long, b long").distinct(),
                  "bucket-pairs")
