"""Similar documents, leaked benchmark items and similar vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from linkflow.llm import grams, jaccard, vectors
from linkflow.llm.components import connected_components
from linkflow.llm.decontamination import find_contamination, without_contamination


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _components(nodes, links) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("chunk", [5, 1 << 20])
def test_word_hashes_tell_words_and_texts_apart(monkeypatch, chunk):
    monkeypatch.setattr(grams, "CHUNK", chunk)
    random.seed(3)
    texts = ["".join(random.choices("abé \n\tZz", k=random.choice([0, 1, 30]))) for _ in range(400)]
    texts += [None, "", "x" * 9000]
    column = pa.array(texts).slice(7)
    hashes, first = grams.word_hashes(column)
    words = [re.findall(r"[^ \n\t]+", (t or "").replace("Z", "z")) for t in column.to_pylist()]
    assert list(np.diff(first)) == [len(w) for w in words]
    flat = [w for own in words for w in own]
    assert len(set(zip(flat, hashes))) == len(set(flat)) == len(set(hashes))


def test_links_of_similar_documents(spark, monkeypatch):
    # Made-up texts: families of near copies, exact copies, and odd rows.  Small
    # blocks make one family span several tasks.
    monkeypatch.setattr(jaccard, "BLOCK_CLASSES", 8)
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgh", k=6))
    texts = []
    for size in (40, 6, 2):
        base = [word() for _ in range(120)]
        for _ in range(size):
            copy = list(base)
            for _ in range(random.randrange(5)):
                copy[random.randrange(120)] = word()
            texts.append(" ".join(copy))
    texts += texts[:5] + [" ".join(word() for _ in range(50)) for _ in range(30)] + ["a b", "a b", None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [_shingles(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    roots = _components(range(len(texts)), links)
    found = {r.doc_id: r for r in jaccard.similar_documents(docs).collect()}
    assert {k: r.component_id for k, r in found.items()} == roots
    assert {k: r.n_links for k, r in found.items()} == {
        k: sum(k in link for link in links) for k in found}
    kept = jaccard.one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))


def test_similar_documents_with_odd_ids(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", 5), (1, "a b c", 5), (None, "a b c", 1), (None, "q r", 1), (4, "q r", 1), (2, None, 1)],
        "doc_id long, text string, key int")
    found = sorted((r.doc_id or -1, r.component_id, r.n_links) for r in jaccard.similar_documents(docs).collect())
    assert found == [(-1, 1, 2), (-1, 4, 1), (1, 1, 2), (1, 1, 2), (2, 2, 0), (4, 4, 1)]
    assert sorted(map(tuple, jaccard.one_of_each(docs).collect()), key=str) == [
        (1, "a b c", 5), (2, None, 1), (4, "q r", 1)]
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        **{k: 0 for k in range(61)}, **{k: 100 for k in range(100, 130)}}


def test_leaked_items(spark):
    # Made-up items; one document holds an exact passage, one an edited one, one only half of it.
    random.seed(6)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    items = [[word() for _ in range(40)] for _ in range(6)]
    edited = [*items[1][:39], "other"]
    filler = [word() for _ in range(300)]
    texts = {1: [*filler, *items[0], *filler], 2: [*filler[:9], *edited], 3: [*filler, *items[2][:20], *filler],
             4: filler, 5: items[3][:3]}
    docs = spark.createDataFrame(
        [(k, " ".join(t).upper() if k == 1 else "\n".join(t), 0) for k, t in texts.items()]
        + [(None, None, 0), (7, "", 0), (4, " ".join(filler), 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(
        [(k, " ".join(t)) for k, t in enumerate(items)] + [(0, " ".join(items[0])), (8, None), (None, "a b")],
        "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_contamination(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1)}
    assert found[1, 0].start == 300 and found[1, 0].similarity == 1
    assert 0.8 <= found[2, 1].similarity < 1
    clean = without_contamination(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 3, 4, 4, 5, 7]
    assert find_contamination(docs, benchmark.limit(0)).count() == 0
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_edited_items_with_distant_fingerprints(spark):
    # Made-up items; one changed word moves each one's fingerprint by 16 to 19 bits.
    def text(k, changed=None):
        return " ".join("new" if i == changed else f"w{k}n{i}" for i in range(50))

    items = (441, 603, 2006, 3629)
    docs = spark.createDataFrame([(k, text(k, 25)) for k in items], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, text(k)) for k in items], "item_id long, text string")
    found = find_contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in items]


def test_links_of_similar_vectors(spark, monkeypatch):
    # Made-up clusters, one of them larger than a list and than a block.
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(1)
    rows, label = [], []
    for size in (50, 5, 2, *[1] * 60):
        centre = rng.normal(size=12)
        rows += [centre + rng.normal(scale=0.08, size=12) for _ in range(size)]
        label += [size % 2] * size
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.98
    links = [(a, b) for a in range(len(rows)) for b in range(a) if close[a, b] and label[a] == label[b]]
    roots = _components(range(len(rows)), links)
    table = spark.createDataFrame([(k, r.tolist(), c) for k, (r, c) in enumerate(zip(rows, label))],
                                  "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.similar_vectors(table).collect()}
    assert {k: r.component_id for k, r in found.items()} == roots
    assert {k: r.n_links for k, r in found.items()} == {k: sum(k in link for link in links) for k in found}


def test_links_between_dense_clusters(spark):
    # Made-up: two clusters, each larger than a list, whose vectors are all linked to each other.
    rng = np.random.default_rng(3)
    middle = np.zeros(16)
    middle[0] = 1
    aside = 0.078 * np.eye(16)[1]
    rows = [middle + side * aside + rng.normal(scale=0.002, size=16) for side in (-1, 1) for _ in range(20)]
    table = spark.createDataFrame([(k, r.tolist(), 1) for k, r in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int")
    found = vectors.similar_vectors(table).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(39, 0)}
    assert [r.vec_id for r in found if r.kept] == [0]


def test_pairs_beside_a_large_group_of_copies(spark, monkeypatch):
    # Made-up: pairs that few codes bring together, and two linked vectors with many copies.
    monkeypatch.setattr(vectors, "CODES", 1)
    monkeypatch.setattr(vectors, "WINDOW", 4)
    rng = np.random.default_rng(5)
    pairs = [c + rng.normal(scale=0.02, size=12) for c in rng.normal(size=(100, 12)) for _ in range(2)]
    copied = [c for c in (np.ones(12), np.ones(12) + 0.01 * np.eye(12)[0]) for _ in range(500)]
    table = spark.createDataFrame([(k, r.tolist(), 1) for k, r in enumerate(pairs + copied)],
                                  "vec_id long, embedding array<double>, label int")
    found = vectors.similar_vectors(table).filter("vec_id < 200").collect()
    assert sum(r.n_links > 0 for r in found) >= 0.97 * len(pairs)


def test_odd_vectors(spark):
    table = spark.createDataFrame(
        [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [0.0, 0.0], 1), (4, None, 1),
         (5, [1.0, 0.0], None), (None, [1.0, 0.01], 1), (6, [float("nan"), 1.0], 1),
         (7, [1.0, 0.0, 0.0], 1), (8, [], 1), (9, [1.0, 0.0], 2), (10, [1.0, None], 1)],
        "vec_id long, embedding array<float>, label int")
    found = vectors.similar_vectors(table).collect()
    linked = [(r.vec_id, r.n_links, r.component_id) for r in found if r.n_links]
    assert sorted(linked, key=str) == [(1, 3, 1), (2, 3, 1), (2, 3, 1), (None, 3, 1)]
    assert all(r.component_id == r.vec_id and r.kept for r in found if not r.n_links)
    assert vectors.similar_vectors(table.limit(0)).count() == 0
