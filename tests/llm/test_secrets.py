"""Credential spans against Python's own regular expressions, links and masks."""

from __future__ import annotations

import random
import re

from linkflow.llm.secrets import MASK, SCOPE, find_secrets, redact_secrets

STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def test_strong_spans_equal_a_plain_search(spark):
    # Made-up credentials mixed with text that almost matches.
    random.seed(4)
    parts = ["token=secret: ", "password = 'hunter22'", "AKIA" + "Q7" * 8, "AKIA12", "é😀 ", "ab12" * 7,
             "API_KEY:abc", "Secret==xyz123", "\n", "word ", "'", "deadbeef"]
    texts = ["".join(random.choices(parts, k=random.randrange(12))) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame([(k % 40 or None, t, "clash") for k, t in enumerate(texts)],
                                 "doc_id long, text string, row string")
    found = sorted((r.doc_id or -1, sorted((s.start, s.kind, s.end) for s in r.spans if not s.weak))
                   for r in find_secrets(docs).collect())
    expected = sorted((k % 40 or -1, sorted(
        (m.start(), kind, m.end()) for kind, (pattern, group, least) in STRONG.items()
        for m in pattern.finditer(t or "") if len(m[group]) >= least)) for k, t in enumerate(texts))
    assert found == expected


def test_weak_parts_need_company(spark):
    # Made-up logins.
    near, far = "x" * (SCOPE - 30), "x " * SCOPE
    texts = {1: "user: bob", 2: "key=abcdef12", 3: f"user: bob {near} key=abcdef12",
             4: f"user: bob {far} key=abcdef12", 5: "https://db.example password=hunter22",
             6: "user: bob account: joe https://a.example"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    weak = {r.doc_id: [s.kind for s in r.spans if s.weak] for r in find_secrets(docs).collect()}
    assert weak == {1: [], 2: [], 3: ["identifier", "value"], 4: [], 5: ["endpoint"], 6: []}


def test_masks_keep_rows_and_columns(spark):
    # Made-up secrets, one text stored twice.
    docs = spark.createDataFrame(
        [(1, "é token=abcdefg. And user: joe", 9, "a"), (1, "é token=abcdefg. And user: joe", 9, "a"),
         (None, None, None, "b"), (3, "clean", 5, "c")],
        "doc_id long, text string, n_chars int, text_sha256 string")
    out = redact_secrets(docs, size_col="n_chars")
    assert out.schema == docs.schema
    masked = f"é {MASK} And {MASK}"
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, masked, len(masked), "a")] * 2 + [(None, None, None, "b"), (3, "clean", 5, "c")], key=str)
    assert redact_secrets(docs.limit(0)).count() == 0
