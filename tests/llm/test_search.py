"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from linkflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, top):
    own = [(k, Counter(_terms(t))) for k, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    held = Counter(t for _, c in own for t in c)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, counts in own:
            m = 50 + 50 * counts.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(_terms(text)))
            if score:
                scores.append((-score, float("inf") if doc_id is None else doc_id))
        out += [(item_id, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("top, part, terms", [(50, 1 << 24, 1 << 20), (3, 2000, 1 << 20), (3, 1 << 24, 150)])
def test_best_documents_of_every_item(spark, monkeypatch, top, part, terms):
    # Made-up texts over a small, uneven vocabulary, with many ties, copies and odd rows.
    monkeypatch.setattr(search, "PART", part)
    monkeypatch.setattr(search, "TERMS_A_PASS", terms)
    random.seed(top)
    words = [f"{random.choice(['É', 'a', 'Z', '9'])}{k}" for k in range(150)]
    text = lambda n: random.choice([" ", "-", "\n", "_ "]).join(
        random.choices(words, [1 / (k + 1) for k in range(150)], k=n))
    docs = [(k, text(random.choice([0, 3, 20, 20, 200]))) for k in range(300)]
    docs += [(k + 300, docs[k][1]) for k in range(80)] + [(900, None), (None, docs[5][1]), docs[7], (901, ".;")]
    items = [(k, text(random.choice([1, 5, 90]))) for k in range(20)]
    items += [items[0], (20, None), (21, ""), (22, "unheard of"), (None, "a1 é3")]
    found = search.ranked_search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"), top)
    plain = lambda r: (-1 if r[0] is None else r[0], r[1], float("inf") if r[2] is None else r[2], r[3])
    assert sorted(map(plain, found.collect())) == sorted(map(plain, _plain(docs, items, top)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0
    assert search.ranked_search(docs, items).count() == 1
