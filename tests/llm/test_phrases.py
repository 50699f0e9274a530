"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from linkflow.llm import phrases


def _plain(rows, longest, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1)
                                for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        whole = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in whole.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        ranked = []
        for p, a in whole.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def _texts():
    # Made-up texts with set phrases, frequent words, one run of the same word, and odd rows.
    random.seed(8)
    words = ["the", "The", "of", "çay", "É", "x'y", "-", "z" * 20, *(f"w{k}" for k in range(60))]
    fixed = ["new york city", "New York", "of the", "é of the w1", "w2 w3"]
    rows = []
    for k in range(400):
        text = "".join(
            random.choice([random.choice(fixed), random.choices(words, [1 / (i + 1) for i in range(68)])[0]])
            + random.choice([" ", " ", " ", " ", "  \t", ", ", ".", "\n", "\x0c"]) for _ in range(random.randrange(60)))
        rows.append((text, random.choice(["en", "de", None, "und"]), 1, "x"))
    return rows + [("the " * 3000, "en", 1, "x"), (None, "fr", 1, "x"), ("", "", 1, "x"), rows[0], rows[0]]


@pytest.mark.parametrize("budget, part, top", [(2_000_000, 1 << 24, 2000), (300, 3000, 40)])
def test_phrases_equal_plain_counts(spark, monkeypatch, budget, part, top):
    # With the small budget frequent prefixes are split up to three times.
    monkeypatch.setattr(phrases, "BUDGET", budget)
    monkeypatch.setattr(phrases, "PART", part)
    rows = _texts()
    docs = spark.createDataFrame(rows, "text string, lang string, n int, phrase string").repartition(3)
    found = phrases.collocations(docs, 4, 12, top)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 4, 12, top)


def test_products_beyond_64_bits(spark, monkeypatch):
    # Made-up counts as a very large corpus would give them.
    a = 9 * 10**16
    table = spark.createDataFrame(
        [("en", [1], a + 1, "a"), ("en", [2], a + 2, "b"), ("en", [1, 2], a, None)],
        "lang string, phrase array<long>, n long, word string")
    sizes = spark.createDataFrame([("en", 5 * a)], "lang string, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (table, sizes))
    assert [tuple(r) for r in phrases.collocations(table).collect()] == [
        ("en", 1, "a b", a, a + 1, a + 2, 5 * a, 2_000_000 * a // (2 * a + 3))]


def test_no_documents(spark):
    docs = spark.createDataFrame([(None, None)], "text string, lang string")
    assert phrases.collocations(docs).count() == phrases.collocations(docs.limit(0)).count() == 0
