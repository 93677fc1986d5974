"""Finding phrases whose words occur together more often than chance, per language.

Each task counts the phrases of its texts in a weighted automaton: states are phrases,
an arc adds a word, and an arc's weight is how often the longer phrase occurs.  Automata
are built word by word from sorted phrases and cut into ranges of prefixes, which are
united by adding up weights.  Ranges are cut to hold equal numbers of phrases, and may
part the phrases that begin with one very common word, so no range grows out of bounds.
The count of a phrase whose own prefix a cut goes through is added up from both sides.

A phrase is no more frequent than its words and pairs of words.  So these are counted
first, and automata follow phrases only over frequent pairs.  Filters of fixed size tell
the tasks which are frequent; they let some others through, but hold none back.  Words
are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave.llm.tables import stored
from skyweave.llm.text_arrays import mix, random_odd, slices, split_words

LONGEST = 5
LEAST = 100
BEST = 2000
COUNTS_AT_ONCE = 1 << 19
WORDS_AT_ONCE = 1 << 20
# Bits of a filter that knows all frequent words or pairs, and some of the others.
FILTER_BITS = 1 << 26
# Bits that the first words of a phrase give to its place in the order of prefixes.
PLACE_BITS = (20, 14, 14, 14)
SAMPLED = 1 << 10

_FACTOR = random_odd(1, 41)[0]
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_GAP = _PIECE_END.copy()
_GAP[[0x09, 0x20]] = True


def _words(part: pa.RecordBatch):
    """The texts, the key of every word in its language, and whether the next word is in the same piece."""
    texts = split_words(part.column("text"), _GAP)
    languages = part.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
                      for name in languages.dictionary.to_pylist()], np.uint64)
    owner = np.repeat(np.arange(part.num_rows), np.diff(texts.word_bounds))
    language = languages.indices.to_numpy()[owner]
    keys = mix(texts.word_hashes(lower=True) ^ salts[language]) if len(owner) else np.zeros(0, np.uint64)
    ends = np.append(0, np.cumsum(_PIECE_END[texts.data]))
    joined = np.zeros(len(keys), bool)
    joined[:-1] = (owner[1:] == owner[:-1]) & (ends[texts.starts[1:]] == ends[texts.ends[:-1]])
    return texts, language, languages.dictionary, keys, joined


def _spelling(texts, first: np.ndarray) -> pa.Array:
    """The given words of some texts, A-Z in lower case."""
    starts, lengths = texts.starts[first], texts.ends[first] - texts.starts[first]
    ends = np.append(0, np.cumsum(lengths))
    data = texts.data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, key, word, n): how often each language's texts (lang, text) have each word."""
    names = ["lang", "key", "word", "n"]

    def add_up(held: list) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        _, first, same = np.unique(table.column("key").to_numpy(), return_index=True, return_inverse=True)
        total = np.zeros(len(first), np.int64)
        np.add.at(total, same, table.column("n").to_numpy())
        table = table.take(pa.array(first)).combine_chunks()
        return pa.RecordBatch.from_arrays([*(table.column(c).combine_chunks() for c in names[:3]), pa.array(total)], names)

    def run(batches):
        held, size = [], 0
        for part in slices(batches, "text"):
            texts, language, languages, keys, _ = _words(part)
            found, first, n = np.unique(keys, return_index=True, return_counts=True)
            held.append(pa.RecordBatch.from_arrays(
                [languages.take(pa.array(language[first])), pa.array(found.view(np.int64)), _spelling(texts, first),
                 pa.array(n, pa.int64())], names))
            size += len(found)
            if size >= COUNTS_AT_ONCE:
                yield add_up(held)
                held, size = [], 0
        if held:
            yield add_up(held)

    return (texts.mapInArrow(run, "lang string, key long, word binary, n long").groupBy("lang", "key", "word")
            .agg(F.sum("n").alias("n")).withColumn("word", F.col("word").cast("string")))


def key_filter(words: DataFrame) -> np.ndarray:
    """A bit for each hash of a key; its size doesn't depend on the number of keys."""
    cells = words.select(F.pmod("key", F.lit(FILTER_BITS)).alias("place")).groupBy(
        F.expr("cast(place div 64 as int)").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for batch in cells.toArrow().to_batches():
        bits[batch.column("cell").to_numpy()] = batch.column("bits").to_numpy()
    return bits.view(np.uint64)


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % np.uint64(FILTER_BITS)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _reaches(frequent: np.ndarray, joined: np.ndarray) -> list[np.ndarray]:
    """For each length, the places where a phrase of so many frequent words begins."""
    begins = [np.flatnonzero(frequent)]
    for length in range(1, LONGEST):
        at = begins[-1]
        at = at[at + length < len(frequent)]
        begins.append(at[joined[at + length - 1] & frequent[at + length]])
    return begins


def _places(keys: np.ndarray, begins: list[np.ndarray]) -> np.ndarray:
    """Where the phrases from each word on stand in the order of prefixes."""
    place = np.zeros(len(keys), np.int64)
    for length, bits in enumerate(PLACE_BITS):
        place <<= bits
        at = begins[length]
        place[at] |= (keys[at + length] >> np.uint64(64 - bits)).astype(np.int64)
    return place


def _pair_keys(keys: np.ndarray) -> np.ndarray:
    """A key for each word with the next; the last word has none next and gets any."""
    return mix(keys * _FACTOR + np.roll(keys, -1))


def _rows(batches, bits: np.ndarray, pair_bits: np.ndarray | None = None):
    """(keys, begins, places) of about a million words at a time."""
    held, size = [], 0
    def ready():
        keys, joined = (np.concatenate(part) for part in zip(*held))
        if pair_bits is not None:
            joined &= _in_filter(pair_bits, _pair_keys(keys))
        begins = _reaches(_in_filter(bits, keys), joined)
        return keys, begins, _places(keys, begins)
    for part in slices(batches, "text"):
        _, _, _, keys, joined = _words(part)
        held.append((keys, joined))
        size += len(keys)
        if size >= WORDS_AT_ONCE:
            yield ready()
            held, size = [], 0
    if held:
        yield ready()


def pair_counts(texts: DataFrame, bits) -> DataFrame:
    """(key, n) of every two frequent words that follow each other."""
    def run(batches):
        for keys, begins, _ in _rows(batches, bits.value):
            found, n = np.unique(_pair_keys(keys)[begins[1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def prefix_ranges(texts: DataFrame, filters, count: int) -> np.ndarray:
    """Where to cut the order of prefixes so that ranges hold about equally many phrases.

    A sample of the phrases sets the cuts.  They decide which task counts a phrase, not the result.
    """
    def run(batches):
        for keys, begins, places in _rows(batches, *filters.value):
            yield pa.RecordBatch.from_arrays([pa.array(places[begins[1]][::SAMPLED])], ["place"])

    parts = [i / count for i in range(1, count)]
    cuts = texts.mapInArrow(run, "place long").agg(F.percentile_approx("place", parts, max(10_000, 10 * count))).first()[0]
    return np.unique(np.array(cuts or [], np.int64))


LEVEL = "parents array<int>, words array<long>, weights array<long>"
AUTOMATON = "range int, " + ", ".join(f"level{i} struct<{LEVEL}>" for i in range(1, LONGEST + 1))


def build_automata(keys: np.ndarray, begins: list[np.ndarray], ranges: np.ndarray) -> pa.RecordBatch:
    """One automaton for each range of prefixes: by level, every arc's source state, word and weight."""
    vocabulary, word = np.unique(keys, return_inverse=True)
    used, state_of = np.unique(ranges[begins[1]], return_inverse=True)
    state = np.zeros(len(keys), np.int64)
    state[begins[1]] = state_of
    # Phrases of one word are counted already, so a word that nothing follows makes no arc.
    bounds, levels = np.arange(len(used) + 1), []
    for length in range(LONGEST):
        at = begins[max(length, 1)]
        arcs, state[at], weight = np.unique(state[at] * len(vocabulary) + word[at + length],
                                            return_inverse=True, return_counts=True)
        source, arc_word = np.divmod(arcs, max(len(vocabulary), 1))
        ends = np.searchsorted(source, bounds)
        source -= np.repeat(bounds[:-1], np.diff(ends)) if length else source
        lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
        levels.append(pa.StructArray.from_arrays(
            [lists(source, pa.int32()), lists(vocabulary[arc_word].view(np.int64), pa.int64()), lists(weight, pa.int64())],
            ["parents", "words", "weights"]))
        bounds = ends
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *levels],
                                      ["range", *(f"level{i}" for i in range(1, LONGEST + 1))])


def _unite(cuts: np.ndarray, least: int):
    """Unite the automata of one range and keep phrases that are, or may still become, frequent."""
    def run(automata: pa.Table) -> pa.Table:
        automata = automata.combine_chunks()
        number = automata.column("range")[0].as_py()
        low = int(cuts[number - 1]) if number else 0
        high = int(cuts[number]) if number < len(cuts) else 1 << sum(PLACE_BITS)
        merged, starts = None, None
        paths, place, out = np.zeros((1, 0), np.uint64), np.zeros(1, np.int64), []
        rest = sum(PLACE_BITS)
        for length in range(1, LONGEST + 1):
            level = automata.column(f"level{length}").combine_chunks()
            parents, words, weights = (level.field(name) for name in ("parents", "words", "weights"))
            sizes = words.value_lengths().to_numpy()
            words, weights = words.flatten().to_numpy().view(np.uint64), weights.flatten().to_numpy()
            source = (np.zeros(len(words), np.int64) if merged is None
                      else merged[parents.flatten().to_numpy() + np.repeat(starts, sizes)])
            alive = np.flatnonzero(source >= 0)
            vocabulary, word = np.unique(words[alive], return_inverse=True)
            arcs, target = np.unique(source[alive] * len(vocabulary) + word, return_inverse=True)
            total = np.zeros(len(arcs), np.int64)
            np.add.at(total, target, weights[alive])
            source, word = np.divmod(arcs, max(len(vocabulary), 1))
            word = vocabulary[word]
            bits = PLACE_BITS[length - 1] if length <= len(PLACE_BITS) else 0
            rest -= bits
            place = (place[source] << bits) | ((word >> np.uint64(64 - bits)).astype(np.int64) if bits else 0)
            parted = (place << rest < low) | ((place + 1) << rest > high)
            kept = (total >= least) | parted
            number_of = np.where(kept, np.cumsum(kept) - 1, -1)
            merged = np.full(len(words), -1, np.int64)
            merged[alive] = number_of[target]
            starts = np.cumsum(sizes) - sizes
            paths, place = np.column_stack([paths[source], word])[kept], place[kept]
            if length > 1:
                ends = pa.array(np.arange(len(paths) + 1) * length, pa.int32())
                out.append(pa.table({"path": pa.ListArray.from_arrays(ends, pa.array(paths.ravel().view(np.int64))),
                                     "n": total[kept]}))
        return pa.concat_tables(out)
    return run


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int = LEAST) -> DataFrame:
    """(path, n) of each phrase of two or more words that occurs ``least`` times: its words' keys and count."""
    spark = texts.sparkSession
    frequent = F.col("n") >= least
    words_known = key_filter(words.where(frequent))
    bits = spark.sparkContext.broadcast(words_known)
    filters = spark.sparkContext.broadcast((words_known, key_filter(pair_counts(texts, bits).where(frequent))))
    cuts = prefix_ranges(texts, filters, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def build(batches):
        for keys, begins, places in _rows(batches, *filters.value):
            if len(begins[1]):
                yield build_automata(keys, begins, np.searchsorted(cuts, places, "right"))

    return (texts.mapInArrow(build, AUTOMATON).groupBy("range").applyInArrow(_unite(cuts, least), "path array<long>, n long")
            .groupBy("path").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _not_inside_longer(phrases: DataFrame, share_percent: int) -> DataFrame:
    """Phrases that no longer phrase holds in ``share_percent`` of their places or more."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("path") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("path") - length + 1), lambda start: F.slice("path", start, length))))
    held = phrases.where(F.size("path") > 2).select(F.explode(inner).alias("path"), "n").groupBy("path").agg(
        F.max("n").alias("held"))
    return phrases.join(held, "path", "left").where(
        F.col("held").isNull() | (100 * F.col("held") < share_percent * F.col("n"))).select("path", "n")


def mine_phrases(docs: DataFrame, least: int = LEAST, most: int = BEST, share_percent: int = 100,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The phrases of two to five words that hold together best in each language.

    Only A-Z are lower-cased.  Phrases don't cross line ends or any of ``.,;:!?``.  A
    phrase that occurs a times, in a language of n words, scores 1000 a n / (l r) rounded
    down, where l and r count its two parts; it is cut where that is lowest, at the first
    such place.  Phrases with fewer than ``least`` occurrences are left out, and so are
    those inside a longer one that occurs in ``share_percent`` of their places.

    Returns (lang, rank, phrase, a, l, r, n, score), ``most`` rows at most per language;
    equal scores go by falling a, then by phrase.  Null texts have no words; a null language
    is ``und``.  Repeated rows count each time.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_column).cast("binary").alias("text"))
    words = stored(word_counts(texts), "word-counts")
    phrases = stored(frequent_phrases(texts, words, least), "frequent-phrases")
    frequent = words.where(F.col("n") >= least)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    spelt = (_not_inside_longer(phrases, share_percent)
             .select("path", F.col("n").alias("a"), F.posexplode("path").alias("at", "key"))
             .join(frequent.select("key", "lang", "word"), "key").groupBy("path", "a")
             .agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("path", "a", "lang", F.array_join("words.word", " ").alias("phrase")))
    # Both parts of a frequent phrase are frequent, so their counts are at hand.
    known = phrases.unionByName(frequent.select(F.array("key").alias("path"), "n"))
    cut = (spelt.join(sizes, "lang").withColumn("k", F.explode(F.sequence(F.lit(1), F.size("path") - 1)))
           .withColumn("first", F.expr("slice(path, 1, k)")).withColumn("rest", F.expr("slice(path, k + 1, size(path))"))
           .join(known.select(F.col("path").alias("first"), F.col("n").alias("l")), "first")
           .join(known.select(F.col("path").alias("rest"), F.col("n").alias("r")), "rest"))
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
