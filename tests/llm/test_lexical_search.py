"""Ranked search against scoring every document."""

import collections
import math
import random
import re

from skyweave.llm.lexical_search import best_documents

DOCS = "doc_id long, text string, rank string, item_id long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, items, most):
    counts = {doc_id: collections.Counter(terms(text)) for doc_id, text, *_ in docs if terms(text)}
    lengths = {doc_id: sum(c.values()) for doc_id, c in counts.items()}
    held = collections.Counter(t for c in counts.values() for t in c)
    asked = collections.defaultdict(set)
    for item_id, text in items:
        asked[item_id] |= set(terms(text))
    rows = []
    for item_id, wanted in asked.items():
        scores = []
        for doc_id, c in counts.items():
            m = 10 + 90 * lengths[doc_id] * len(counts) // sum(lengths.values())
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:most])]
    return sorted(rows, key=repr)


def test_search_equals_scoring_every_document(spark):
    pick = random.Random(5)
    words = ["the", "The", "rain", "É", "é", "漢字", "x1", "e-mail", "_", "🙂", *(f"w{i}" for i in range(60))]
    say = lambda n: " ".join(pick.choice(words) for _ in range(n))
    texts = [None, "", " .,", "the", say(30), say(30), *["same text the rain"] * 15, "the " * 5000,
             *(say(pick.choice([2, 9, 9, 9, 40, 300])) for _ in range(400)), say(20_000)]
    docs = [(i * 7 - 20, text, "r", 5) for i, text in enumerate(texts)]
    items = [(1, "the rain, THE É 漢字"), (2, None), (3, "..."), (4, "unheard"), (5, say(50)), (6, "same text"),
             (7, "w1"), (7, "w2 w1"), (7, "w1"), (None, "x1"), (8, "the")]
    df = spark.createDataFrame(docs, DOCS).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for most in (10, 1):
        assert sorted(map(tuple, best_documents(df, asked, most).collect()), key=repr) == by_hand(docs, items, most)
    assert best_documents(df.limit(0), asked).count() == 0
    assert best_documents(df, asked.limit(0)).count() == 0
