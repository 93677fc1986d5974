"""Exact SentencePiece token counts without moving any word between tasks.

No vocabulary piece spans a space that follows another character, so a text's
tokens are those of its words, each with the space before it.  Word lengths come
from two tiers inside the task: a broadcast table of the corpus' most frequent
words, of bounded size, and a cache of each worker for the rest.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.llm.recent import Recent

FREQUENT_WORDS = 50_000
SUMMARY_WORDS = 4_000
COUNTED_WORDS = 100_000
REMEMBERED = 250_000


def read_model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of a model file, which must keep words apart and text unchanged."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    if any(re.search("[^▁]▁", piece) for piece in pieces):
        raise ValueError("a vocabulary piece spans several words; words can't be counted alone")
    return model


def frequent_words(docs: DataFrame, text_column: str = "text", most: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words of all texts, from one bounded summary per task.

    A summary may miss a word that is rare in every task.  That only leaves the
    word to the workers' caches; no count depends on it.
    """
    def summarise(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or "").split(" "))
                if len(seen) > COUNTED_WORDS:
                    seen = Counter(dict(seen.most_common(COUNTED_WORDS // 4)))
        top = [(word, n) for word, n in seen.most_common(SUMMARY_WORDS) if len(word) < 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
            ["word", "n"])

    found = docs.select(text_column).mapInArrow(summarise, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [row["word"] for row in top.collect()]


class Counts:
    """Counts tokens by words."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, frequent: dict[str, int]):
        self.model = model
        self.newline = len(model.encode("\n"))
        self.lines = Recent(lambda line: len(model.encode(f"\n{line}")) - self.newline, REMEMBERED // 4)
        self.words = Recent(lambda word: frequent.get(word) or self._word(word), REMEMBERED)
        self.alone = re.compile("  |^ |▁").search
        self.split_lines = all("\n" not in model.id_to_piece(i) for i in range(model.vocab_size()))

    def _word(self, word: str) -> int:
        """Tokens of a word after a space; a line feed is no part of any piece."""
        if not self.split_lines or "\n" not in word:
            return len(self.model.encode(word)) if word else 1
        first, *others = word.split("\n")
        return self._word(first) + sum(self.newline - 1 + (self.lines[x] if x else 0) for x in others)

    def count(self, text: str) -> int:
        if not text:
            return 0
        if self.alone(text) or text[-1] == " ":
            return len(self.model.encode(text))
        return sum(map(self.words.__getitem__, text.split(" ")))


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token counts of whole texts, as the SentencePiece library gives them.

    Returns (id, n_bytes, n_tokens, over_limit): UTF-8 bytes, tokens without
    begin and end marks, and whether there are more than ``limit``.  A null text
    counts as empty.  Repeated rows are counted each; other columns are ignored.
    """
    tokenizer = read_model(model)
    words = frequent_words(docs, text_column)
    counts = Counts(tokenizer, {})
    lengths = {word: counts.words[word] for word in words}
    shared = docs.sparkSession.sparkContext.broadcast((model, lengths))
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches):
        content, frequent = shared.value
        counts = Counts(sentencepiece.SentencePieceProcessor(model_proto=content), frequent)
        for batch in batches:
            found = [counts.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(found, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
