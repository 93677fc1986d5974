"""Chat formatting with any template, and the loss mask that goes with it.

A template is a function from a list of turns to one string, and is never looked
into.  It renders every prefix of a conversation; what a prefix adds to the one
before it is the last turn's span.  A second rendering with a placeholder for the
turn's text shows where in the span the text lies.  If a prefix doesn't begin with
the one before it, the template rewrites history and earlier spans can't be kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[dict]], str]

START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat models read as control tokens.
CONTROL = [START, END, "<s>", "</s>", "[INST]", "[/INST]"]
PLACEHOLDER = "￼text￼"

_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash inside every control string; one that has some gets one more."""
    return _PLAIN.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def marked_turns(turns: list[dict]) -> str:
    """The default template: role and text of each turn between start and end marks."""
    return "".join(f"{START}{turn['role']}\n{turn['text']}{END}\n" for turn in turns)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that the default template was given."""
    return [(unescape(role).replace("\\n", "\n").replace("\\\\", "\\"), unescape(text))
            for role, text in _TURN.findall(formatted)]


def render(turns: list[tuple[str, str]], template: Template, trained: str) -> tuple[str, list[tuple[int, int]], bool]:
    """(output, spans of the trained role's texts, whether the template rewrites history).

    If history is rewritten, only spans found in the last rendering are given.
    """
    given, spans, rewrites = [], [], False
    before = template([])
    for role, text in turns:
        role = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        turn = {"role": role, "text": escape(text)}
        now = template([*given, turn])
        if not now.startswith(before):
            rewrites, spans = True, []
        if role == trained:
            probe = template([*given, turn | {"text": PLACEHOLDER}])
            start = probe.rfind(PLACEHOLDER)
            end = len(now) - (len(probe) - start - len(PLACEHOLDER))
            if start >= 0 and now[start:end] == turn["text"]:
                spans.append((start, end))
            else:
                rewrites = True
        given.append(turn)
        before = now
    return before, spans, rewrites


def format_conversations(turns: DataFrame, template: Template = marked_turns, trained: str = "assistant") -> DataFrame:
    """One training string per conversation, with the spans that count for the loss.

    ``turns`` has (conv_id, turn, role, text).  Returns (conv_id, formatted,
    loss_spans, rewrites_history); spans are in code points.  Turns go by number,
    null first, and equal numbers by role and text; null roles and texts count as
    empty.  A conversation becomes one string, so it must fit into one cell, and its
    turns are gathered for that.  Other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            rendered = [render([(t["role"], t["text"]) for t in row.as_py()], template, trained)
                        for row in batch.column("turns")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([r[0] for r in rendered], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in r[1]] for r in rendered],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([r[2] for r in rendered], pa.bool_())],
                ["conv_id", "formatted", "loss_spans", "rewrites_history"])

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    gathered = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    return gathered.mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>, "
                                    "rewrites_history boolean")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars): the digest of every turn's role and text, each followed by a
    line feed, and the length and digest of all text under the loss mask.
    """
    def run(batches):
        for batch in batches:
            out = []
            for formatted, spans in zip(batch.column("formatted"), batch.column("loss_spans")):
                formatted = formatted.as_py()
                found = read_turns(formatted)
                loss = "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans.as_py())
                out.append((len(found), "".join(f"{role}\n{text}\n" for role, text in found), len(loss), loss,
                            len(formatted)))
            columns = list(zip(*out)) or [()] * 5
            digest = lambda texts: pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(columns[0], pa.int64()), digest(columns[1]),
                 pa.array(columns[2], pa.int64()), digest(columns[3]), pa.array(columns[4], pa.int64())],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template and digest what reads back."""
    return formatted_digests(format_conversations(turns))
