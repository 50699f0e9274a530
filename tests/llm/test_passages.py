"""Repeated passages against a plain search for equal windows."""

from __future__ import annotations

import random
import re

import pytest

from linkflow.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(rows: list[tuple], n: int) -> list[tuple]:
    """Every window's smallest document, then the words that repeated windows cover."""
    first: dict[tuple, float] = {}
    own = [(float("inf") if k is None else k, WORD.findall(text or "")) for k, text, *_ in rows]
    for doc_id, words in own:
        for at in range(len(words) - n + 1):
            window = tuple(words[at:at + n])
            first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for doc_id, words in own:
        keep = [True] * len(words)
        for at in range(len(words) - n + 1):
            if first[tuple(words[at:at + n])] < doc_id:
                keep[at:at + n] = [False] * n
        out.append((doc_id, len(words), len(words) - sum(keep),
                    " ".join(w for w, k in zip(words, keep) if k)))
    return sorted(out)


@pytest.mark.parametrize("n, part", [(13, 1 << 24), (13, 900), (30, 1 << 24), (5, 900)])
def test_passages_of_earlier_documents_go(spark, monkeypatch, n, part):
    # Made-up texts that share passages of many lengths, with odd rows and a long text.
    monkeypatch.setattr(passages, "PART", part)
    random.seed(n)
    word = lambda: random.choice(["ça", "b", "B", "it", "x" * 30, "die", "\x1f", "so", "e", "new"])
    pool = [[word() for _ in range(random.randrange(3, 70))] for _ in range(25)]
    texts = []
    for _ in range(150):
        text = []
        for _ in range(random.randrange(6)):
            text += random.choice(pool) + [word() for _ in range(random.randrange(9))]
        texts.append(random.choice([" ", "\n", "\t ", "\x0b"]).join(text))
    texts += [texts[3]] * 20 + ["same " * 60, "same " * 30, None, "", " \r ", " ".join(sum(pool, []) * 9)]
    ids = random.sample(range(-50, 900), len(texts))
    rows = [(k, t, 7, "x") for k, t in zip(ids, texts)]
    rows += [(None, texts[5], 7, "x"), (None, texts[5], 7, "x"), rows[9], (rows[9][0], texts[8], 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, answers string").repartition(5)
    found = passages.remove_repeated_passages(docs, n).collect()
    assert sorted((float("inf") if r[0] is None else r[0], *r[1:]) for r in found) == _plain(rows, n)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeated_passages(docs).count() == 0
