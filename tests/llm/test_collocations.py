"""Phrases against counting every one of them, and automata cut anywhere against uncut ones."""

import collections
import random
import re

import numpy as np
import pyarrow as pa

from skyweave.llm import collocations
from skyweave.llm.collocations import mine_phrases

DOCS = "doc_id long, text string, lang string, rank int, n string"


def by_hand(docs, least, most):
    counts, sizes, rows = collections.defaultdict(collections.Counter), collections.Counter(), []
    for _, text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda c: c[0].lower(), piece))
            sizes[lang or "und"] += len(words)
            for length in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i + 1, phrase.decode(), -a, l, r, sizes[lang], -score)
                 for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(rows)


def test_phrases_equal_counting_all(spark):
    pick = random.Random(6)
    words = ["the", "of", "The", "été", "漢", "x y", "a.", "b,", "\n", "\t", "-", *(f"w{i}" for i in range(25))]
    say = lambda n: " ".join(pick.choice(words) for _ in range(n))
    texts = [None, "", " . ", "the the the the the the the", "one long phrase here now " * 9, say(5000),
             *["copied passage of seven words or so"] * 30, *(say(pick.randint(0, 60)) for _ in range(150))]
    docs = [(i, text, ("en", "de", None, "und")[i % 4], 1, "n") for i, text in enumerate(texts)]
    df = spark.createDataFrame(docs, DOCS).repartition(5)
    for least, most in ((6, 2000), (3, 20)):
        assert sorted(map(tuple, mine_phrases(df, least, most).collect())) == by_hand(docs, least, most)
    assert mine_phrases(df.limit(0)).count() == 0


def test_cuts_between_prefixes_change_no_count():
    pick = np.random.default_rng(1)
    vocabulary = collocations.mix(np.arange(1, 9, dtype=np.uint64))
    shards = []
    for _ in range(3):
        keys = vocabulary[np.minimum(pick.geometric(0.5, 900), 8) - 1]
        begins = collocations._reaches(keys != vocabulary[7], pick.random(900) < 0.9)
        shards.append((keys, begins, collocations._places(keys, begins)))
    want = collections.Counter(tuple(keys[i:i + n + 1].view(np.int64).tolist())
                               for keys, begins, _ in shards for n in range(1, 5) for i in begins[n])
    places = np.unique(np.concatenate([places[begins[1]] for _, begins, places in shards]))
    for cuts in (places[:0], places[[3, 40]], places[::7], places[::2] + 1):
        parts = pa.Table.from_batches([collocations.build_automata(keys, begins, np.searchsorted(cuts, places, "right"))
                                       for keys, begins, places in shards])
        got = collections.Counter()
        for number in parts.column("range").unique():
            found = collocations._unite(cuts, 4)(parts.filter(pa.compute.equal(parts.column("range"), number)))
            for row in found.to_pylist():
                got[tuple(row["path"])] += row["n"]
        assert {p: n for p, n in got.items() if n >= 4} == {p: n for p, n in want.items() if n >= 4}
