"""Quality rules: word and line checks, then tokeniser fertility by language.

Public tokenizers split text like that they were made from into few, varied
tokens.  Symbols, wrongly decoded bytes and endless repetition show as few
characters per token, many tokens that are only part of a character, and low
token entropy.  Languages differ in all three, so each language has its own bands.
They are measured from the median and the upper quartile, which poor texts move least,
and all sources weigh the same, so one large source of poor texts can't widen a band.
Languages with few texts use the bands of their script.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave.llm.byte_bpe import SPLIT, read_ranks
from skyweave.llm.recent import keep_in_worker
from skyweave.llm.tables import stored
from skyweave.llm.text_arrays import _BYTE, GAP, add_up, mix, random_odd, slices, span_hashes, split_words

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# How far a band reaches from its median, in distances from there to the upper quartile.
BAND_WIDTHS = {"chars_per_token": 7.0, "byte_share": 7.0, "token_entropy": 5.0}
# No band is narrower than this, as a share of the median or, for byte_share, of all tokens.
LEAST_MARGIN = 0.05
# Languages with fewer texts have no bands of their own.
LEAST_TEXTS = 50

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_OWNER = random_odd(1, 23)[0]
# The script that a letter's first byte in UTF-8 tells; 0 where it tells none.
_SCRIPT = np.zeros(256, np.uint8)
for _number, _spans in enumerate(["AZ az \xc3\xc9", "\xce\xcf", "\xd0\xd4", "\xd6\xd7", "\xd8\xdb", "\xe0\xe0",
                                  "\xe3\xe9", "\xea\xed"], 1):
    for _first, _last in _spans.split():
        _SCRIPT[ord(_first):ord(_last) + 1] = _number


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same text."""
    return mix(hashes ^ (owner.astype(np.uint64) + np.uint64(1)) * _OWNER)


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Per text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    texts = split_words(column)
    data, bounds = texts.data, texts.bounds
    out = {"n_words": np.diff(texts.word_bounds),
           "word_chars": add_up(~GAP[data] & ((data & 0xC0) != 0x80), bounds),
           "n_symbols": add_up(_SYMBOLS[data], bounds)}

    breaks = np.flatnonzero(data == 10)
    owner = np.concatenate([np.arange(len(column)), np.searchsorted(bounds, breaks, "right") - 1])
    starts = np.concatenate([bounds[:-1], breaks + 1])
    following = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
    ends = np.maximum(np.minimum(following, bounds[owner + 1]), starts)
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    owner, starts, ends = owner[worded], starts[worded], ends[worded]
    lines = _within(span_hashes(_BYTE[data], starts, ends), owner)
    _, first = np.unique(lines, return_index=True)
    out["n_dup_lines"] = (np.bincount(owner, minlength=len(column))
                          - np.bincount(owner[first], minlength=len(column)))

    starts, owner = texts.owners(3)
    windows = _within(span_hashes(texts.word_hashes(), starts, starts + 3), owner)
    order = np.argsort(windows)
    same = np.flatnonzero(np.diff(windows[order].view(np.int64)) == 0)
    twice = starts[np.concatenate([order[same], order[same + 1]])]
    covered = np.zeros(len(texts.starts), bool)
    for step in range(3):
        covered[twice + step] = True
    out["n_repeat_words"] = add_up(covered, texts.word_bounds)
    return out


def main_scripts(column: pa.Array) -> np.ndarray:
    """The number of each text's most frequent script."""
    texts = split_words(column)
    script = _SCRIPT[texts.data]
    most, out = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
    for number in np.flatnonzero(np.bincount(script, minlength=2)[1:]) + 1:
        letters = add_up(script == number, texts.bounds)
        out[letters > most] = number
        most = np.maximum(most, letters)
    return out


class Fertility:
    """Measures how a vocabulary splits a text."""

    def __init__(self, vocabulary: bytes):
        ranks = read_ranks(vocabulary)
        self.encoding = tiktoken.Encoding("fertility", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.partial = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            self.partial[rank] = "�" in token.decode("utf-8", "replace")

    def measure(self, text: str) -> tuple[float, float, float]:
        """(characters per token, share of part-character tokens, relative token entropy).

        The entropy is divided by its largest value for the number of tokens.
        """
        ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        if len(ids) < 2:
            return float(len(text)), 0.0, 1.0
        share = np.unique(ids, return_counts=True)[1] / len(ids)
        entropy = -(share * np.log2(share)).sum() / np.log2(len(ids))
        return len(text) / len(ids), float(self.partial[ids].mean()), float(entropy)


def worker_fertility(vocabulary: bytes) -> Fertility:
    """This Python worker's vocabulary, read once for all of its tasks."""
    return keep_in_worker(Fertility, vocabulary, lambda: Fertility(vocabulary))


def _bands(good: DataFrame, key: str) -> DataFrame:
    """(key, texts, and per measure its median and upper quartile), all sources of a key weighing the same."""
    sizes = good.groupBy(key, "source").agg(F.count("*").alias("size"))
    pairs = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.round(m, 4).alias("value")) for m in BAND_WIDTHS)))
    values = (good.select(key, "source", pairs.alias("pair")).groupBy(key, "source", "pair").count()
              .join(sizes, [key, "source"]).groupBy(key, "pair.measure", "pair.value")
              .agg(F.sum(F.col("count") / F.col("size")).alias("weight")))
    every = Window.partitionBy(key, "measure")
    upto = every.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sums of fractions may end just below the whole.
    values = values.withColumn("share", F.sum("weight").over(upto) / F.sum("weight").over(every) + 1e-9)
    bands = values.groupBy(key).agg(*(
        F.array(*(F.min(F.when((F.col("measure") == m) & (F.col("share") >= q), F.col("value"))) for q in (0.5, 0.75)))
        .alias(f"{m}_{key}") for m in BAND_WIDTHS))
    return bands.join(sizes.groupBy(key).agg(F.sum("size").alias(f"{key}_texts")), key)


def score_quality(docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Judge every whole text.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, chars_per_token, byte_share, token_entropy, kept).  ``base_failed``
    holds for texts under 50 words and those with over half their words in
    repeated three-word windows; they have no token measures.  Others are kept
    unless a measure lies outside their language's band.  Null texts count as
    empty, texts without a language share a band, and repeated rows are judged
    each.  Without a source column all texts count as one source.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[id_column].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measures = list(BAND_WIDTHS)

    def run(batches):
        fertility = worker_fertility(shared.value)
        for part in slices(batches, "text"):
            found = text_statistics(part.column("text"))
            failed = ((found["n_words"] < LEAST_WORDS)
                      | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]))
            rated = [(None,) * 3 if bad else fertility.measure(text.as_py().decode("utf-8", "replace"))
                     for bad, text in zip(failed, part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("lang"), part.column("source"),
                 pa.array(main_scripts(part.column("text")), pa.int64()), *(pa.array(found[c], pa.int64()) for c in counts),
                 pa.array(failed), *(pa.array([r[i] for r in rated], pa.float64()) for i in range(3))],
                ["id", "lang", "source", "script", *counts, "base_failed", *measures])

    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), name(language_column).alias("lang"),
                       (name(source_column) if source_column in docs.columns else F.lit("")).alias("source"),
                       F.col(text_column).cast("binary").alias("text"))
    schema = ", ".join([f"id {kind}", "lang string", "source string", "script long", *(f"{c} long" for c in counts), "base_failed boolean",
                        *(f"{m} double" for m in measures)])
    rated = stored(rows.mapInArrow(run, schema), "text-measures")

    good = rated.where("not base_failed")
    inside = F.lit(True)
    for m in measures:
        q = F.when(F.col("lang_texts") >= LEAST_TEXTS, F.col(f"{m}_lang")).otherwise(F.col(f"{m}_script"))
        least = F.lit(LEAST_MARGIN) * (F.lit(1) if m == "byte_share" else q[0])
        margin = F.greatest(BAND_WIDTHS[m] * (q[1] - q[0]), least)
        inside = inside & (F.col(m) <= q[0] + margin if m == "byte_share" else F.col(m) >= q[0] - margin)
    # Broadcast, since one language may hold most of the texts.
    judged = (rated.join(F.broadcast(_bands(good, "lang")), "lang", "left")
              .join(F.broadcast(_bands(good, "script")), "script", "left"))
    return judged.select(F.col("id").alias(id_column), *counts, "base_failed", *measures,
                         (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
