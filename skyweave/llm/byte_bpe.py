"""Byte-level BPE as a lazily determinised transducer, and its streaming inverse.

A merge table fixes, for each pair of tokens, whether the two can stand next to
each other: they can if encoding their joined bytes gives the pair back.  A text
piece has exactly one split into tokens in which all neighbours pass that test,
and it is the split that merging gives.  So the encoder is a transducer whose
states are tokens.  Its moves are worked out when a text first needs them, and it
settles each token after reading a bounded number of bytes beyond it.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.llm.recent import Recent, keep_in_worker

# Unicode white space, as the split pattern below means it.
SPACES = r"\t-\r \x85\xa0  -     　"
# The public split pattern of the rank files, with white space spelled out.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACES + r"\p{L}\p{N}]+"
         r"|[" + SPACES + r"]+(?![^" + SPACES + r"])|[" + SPACES + r"]+")
REMEMBERED = 300_000
CACHED_MOVES = 400_000
START, TOKEN, NO_MOVES = -1, -1, {}
BLOCK = 1 << 14


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The token bytes and ids of a rank file: base64, a space and the id on each line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


def merge(piece: bytes, ranks: dict[bytes, int], least: int = 1) -> list[int]:
    """Encode a short piece by merging the lowest-ranked neighbours, leftmost first.

    Merging ends early when ``least`` parts are left.
    """
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > least:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
        if rank == 1 << 60:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class Transducer:
    """Encodes pieces by a merge table, finding its moves as texts need them.

    A state is the last token taken.  From there the transducer reads ahead, at
    most as far as the longest token, and takes the longest token that fits the
    state.  If no token fits, it steps back and takes a shorter one.  Whether two
    tokens fit is worked out once and kept as a move of the state.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.beyond = max(ranks.values()) + 1
        self.root: dict = {}
        for token, rank in ranks.items():
            node = self.root
            for byte in token:
                node = node.setdefault(byte, {})
            node[TOKEN] = rank
        self.moves: dict[int, dict[int, bool]] = {}
        self.known = 0
        self.halves: dict[int, list[int]] = {}

    def _halves(self, token: int) -> list[int]:
        """The two tokens whose merge gives this one; a single byte has itself alone."""
        found = self.halves.get(token)
        if found is None:
            found = self.halves[token] = merge(self.bytes_of[token], self.ranks, least=2)
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joined bytes gives them back.

        Their merges are undone, the latest first.  At each point the parts that
        touch must have no merge of their own that would have come earlier.
        """
        limit = self.beyond
        while True:
            if self.ranks.get(self.bytes_of[left] + self.bytes_of[right], limit) < limit:
                return False
            before, after = self._halves(left), self._halves(right)
            if len(before) == 2 and (left > right or len(after) == 1):
                limit, left = left, before[1]
            elif len(after) == 2:
                # Of equal merges the one further left comes first.
                limit, right = right + 1, after[0]
            else:
                return True

    def _fit(self, before: int, token: int) -> bool:
        """Whether the token can follow; merging never gives some tokens at all."""
        if self.known >= CACHED_MOVES:
            self.moves.clear()
            self.known = 0
        self.known += 1
        fit = len(self._halves(token)) <= 2 and (before == START or self._stay_apart(before, token))
        self.moves.setdefault(before, {})[token] = fit
        return fit

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece of text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        taken, passed, closed = [], [], set()
        at, before, size = 0, START, len(piece)
        while at < size:
            options, node, end = [], self.root, at
            while end < size and (node := node.get(piece[end])):
                end += 1
                if (token := node.get(TOKEN)) is not None:
                    options.append((token, end))
            while True:
                moves, found = self.moves.get(before, NO_MOVES), False
                while options and not found:
                    token, end = options.pop()
                    if end not in closed:
                        found = moves.get(token)
                        if found is None:
                            found = self._fit(before, token)
                if found:
                    break
                if not taken:
                    raise ValueError("the vocabulary lacks some single bytes")
                closed.add(at)
                taken.pop()
                at, before, options = passed.pop()
            passed.append((at, before, options))
            taken.append(token)
            at, before = end, token
        return taken


class Encoder:
    """Encodes texts; remembers recent pieces, and the ids of recent words as decimals."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT).findall
        self.odd_gap = re.compile(r" \s").search
        self.at_words = re.compile(f" (?=[^{SPACES}])").split
        self.pieces = Recent(lambda piece: self.transducer.encode(piece.encode()), REMEMBERED // 8)
        self.words = Recent(self._word, REMEMBERED)
        self.decoder = Decoder(self.transducer.bytes_of)

    def _word(self, word: str) -> str:
        """The ids of a word after a space; letters alone are one piece."""
        spaced = f" {word}"
        return ",".join(map(str, self.transducer.encode(spaced.encode()) if word.isalpha() else self.piecewise(spaced)))

    def piecewise(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text))))

    def encode_spelt(self, text: str) -> tuple[np.ndarray, str]:
        """The ids of a text, also as decimals joined by commas.

        No piece spans a space that a word follows, so words stand alone.
        """
        first, *words = self.at_words(text) if text[-1:] == " " or self.odd_gap(text) else text.split(" ")
        begin = [",".join(map(str, self.piecewise(first)))] if first else []
        spelt = ",".join(chain(begin, map(self.words.__getitem__, words)))
        return np.fromstring(spelt, np.int32, sep=","), spelt

    def encode(self, text: str) -> list[int]:
        return self.encode_spelt(text)[0].tolist()


class Decoder:
    """Turns streams of ids back into text."""

    def __init__(self, bytes_of: dict[int, bytes]):
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def text(self, ids: np.ndarray | list[int]) -> Iterator[str]:
        """The text as it comes, some ten thousand tokens at a time.

        A character split over tokens waits for its rest; bytes that are no UTF-8 become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), BLOCK):
            block = np.asarray(ids[at:at + BLOCK])
            lengths = self.lengths[block]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(self.starts[block] - ends + lengths, lengths)
            yield machine.decode(self.data[places].tobytes())
        yield machine.decode(b"", final=True)


def worker_encoder(vocabulary: bytes) -> Encoder:
    """This Python worker's encoder, which keeps its moves and caches from task to task."""
    return keep_in_worker(Encoder, vocabulary, lambda: Encoder(read_ranks(vocabulary)))


def encode_texts(docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns (id, n_tokens, ids, ids_sha256, decoded_sha256): the ids, the digest
    of their decimals joined by commas, and the digest of the text they decode to
    in UTF-8.  A null text counts as empty and has no ids.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches):
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids_out, digests, decoded = [], [], []
                for text in part.column("text"):
                    ids, spelt = encoder.encode_spelt(text.as_py() or "")
                    ids_out.append(ids)
                    digests.append(hashlib.sha256(spelt.encode()).hexdigest())
                    digest = hashlib.sha256()
                    for piece in encoder.decoder.text(ids):
                        digest.update(piece.encode())
                    decoded.append(digest.hexdigest())
                counts = np.array([len(ids) for ids in ids_out])
                ids_column = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(np.concatenate(ids_out)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts, pa.int64()), ids_column,
                     pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                    ["id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids array<int>, ids_sha256 string, "
                                "decoded_sha256 string").withColumnRenamed("id", id_column)
