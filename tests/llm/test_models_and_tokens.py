"""Toxicity on held-out labels, token round trips, chat repair and likelihood."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from linkflow.llm import chat, likelihood, pieces, toxicity
from linkflow.llm.corpus import read_corpus


def test_held_out_toxic_texts_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, folder).filter("held_out").join(
        read_corpus(spark, folder, "labels"), "doc_id").toPandas()
    caught = scored["predicted"][scored["toxic"] == 1].mean()
    false_alarms = scored["predicted"][scored["toxic"] == 0].mean()
    assert caught > 0.85 and false_alarms < 0.02


def test_toxicity_without_both_classes(spark):
    docs = spark.createDataFrame([(1, None, 0), (None, "", 0), (3, "words", 0), (3, "words", 0)],
                                 "doc_id long, text string, score int")
    for labels in ([], [(1, 1)], [(1, None), (3, 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = {r.score for r in toxicity.score_toxicity(docs, model).collect()}
        assert len(scores) == 1 and 0 <= scores.pop() <= 1


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.mark.parametrize("chunk", [7, 1 << 21])
def test_pieces_give_the_text_back(monkeypatch, vocabulary, chunk):
    monkeypatch.setattr(pieces, "CHUNK", chunk)
    random.seed(2)
    texts = ["", " ", "a", "\n\n", pieces.MARK, "x" * 5000, " two  spaces "] + [
        "".join(random.choices(f"ab é \n{pieces.MARK}😀;\r", k=random.randrange(60))) for _ in range(500)]
    encoder = pieces.Encoder(vocabulary)
    assert [t.decode() for t in encoder.decode(*encoder.encode(texts))] == texts


def test_pieces_have_the_best_score(vocabulary):
    random.seed(3)
    words = sorted({" " + "".join(random.choices("theandiorngs", k=random.randrange(1, 12))) for _ in range(300)})
    scores = {k: vocabulary.scores[p] for p, k in vocabulary.ids.items()}
    for word, ids in zip(words, pieces.segment_sorted(words, vocabulary)):
        best = [0.0]
        for j in range(1, len(word) + 1):
            best.append(max(best[i] + s for i in range(j)
                            if (s := vocabulary.scores.get(word[i:j])) is not None))
        assert math.isclose(sum(scores[k] for k in ids), best[-1])


def test_encoded_table_decodes(spark, vocabulary):
    docs = spark.createDataFrame([(1, "Hello wörld\n", "x"), (None, None, "y"), (1, "Hello wörld\n", "x")],
                                 "doc_id long, text string, ids string")
    encoded = pieces.encode_texts(docs, vocabulary)
    assert encoded.columns == ["doc_id", "ids", "n_tokens", "exact"]
    assert encoded.filter("not exact").count() == 0
    assert [r.text for r in pieces.decode_ids(encoded, vocabulary).collect()] == [
        "Hello wörld\n", "", "Hello wörld\n"]


def _cost(roles, repaired) -> int:
    cost = sum(chat.INSERT * len(inserted) + chat.RELABEL * (role != new) + chat.MERGE * merged
               for role, (new, merged, inserted) in zip(roles, repaired))
    return cost + chat.INSERT * len(chat.ENDINGS[repaired[-1][0]])


def test_repair_is_the_cheapest():
    for roles in itertools.product([*chat.ROLES, None], repeat=3):
        best = math.inf
        for new in itertools.product(chat.ROLES, repeat=3):
            for merged in itertools.product([False, True], repeat=3):
                state, plan = chat.START, []
                for role, merge in zip(new, merged):
                    inserted = () if merge else chat._bridge(state, role)
                    if inserted is None or (merge and state != role):
                        break
                    plan.append((role, merge, inserted))
                    state = role
                else:
                    best = min(best, _cost(roles, plan))
        assert _cost(roles, chat.repair(list(roles))) == best


def test_chats_over_many_partitions(spark):
    # Made-up turns: one chat holds most of them, and texts imitate the markers.
    random.seed(1)
    rows = [(random.choice([1, 1, 1, 2, None]), k if k % 7 else None,
             random.choice(["user", "assistant", " System", "tool", None]),
             None if k % 50 == 0 else f"t{k}<|im_end|>") for k in range(600)]
    turns = spark.createDataFrame(rows + rows[:5], "conv_id long, turn long, role string, text string")
    costs = []
    for partitions in (1, 9):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        chats = defaultdict(list)
        for r in sorted(chat.format_chats(turns).collect(), key=lambda r: r.place):
            chats[r.conv_id].append(r)
        spark.conf.set("spark.sql.shuffle.partitions", before)
        assert sum(map(len, chats.values())) == len(set(rows))
        for own in chats.values():
            whole = "".join(r.rendered for r in own)
            shown = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", whole, re.S)
            assert whole == "".join(chat.OPENING.format(role=a) + b + chat.CLOSING for a, b in shown)
            state = chat.START
            for role, _ in shown:
                assert role in chat.FOLLOWS[state]
                state = role
            assert state == "assistant"
        costs.append({k: sum(chat.MERGE * ("merge" in r.action) + chat.RELABEL * ("relabel" in r.action)
                             + chat.INSERT * len(r.inserted) for r in own) for k, own in chats.items()})
    assert costs[0] == costs[1]
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_attention_adds_up_and_learns_order():
    # Made-up ids that follow one another in a fixed cycle.
    texts = [np.arange(k, k + 200) % 7 for k in range(40)]
    model = likelihood.train_attention(texts, 300)
    ids = np.arange(100) % 7
    assert model.log10_probability([ids])[0] > -20 > model.log10_probability([ids[::-1].copy()])[0]
    # After 3 and 4, all tokens and the end together have probability 1.
    windows = likelihood.windows_of([np.array([3, 4])], model.place)
    hidden = np.repeat(model.forward(windows)[-1][0, 2:3], 301, axis=0)
    chances = model.predict(hidden, model.place[:301])[0] + model.inside[:301]
    assert math.isclose(np.exp(chances).sum(), 1, rel_tol=1e-4)


def test_attention_equals_plain_loops():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 50, n) for n in (0, 1, 15, 16, 17, 40)]
    model = likelihood.train_attention(texts, 50)
    w, width, block = model.weights, likelihood.WIDTH, likelihood.BLOCK
    token = w["token"].astype(float).reshape(-1, 4, width)
    expected = []
    for ids in texts:
        read = [51] * (block + 1) + list(ids)
        total = 0.0
        for k, target in enumerate([*ids, 50]):
            now = k + block
            window = range(now // block * block - block, now + 1)
            query, own = token[model.place[read[now]], :2]
            force = [math.exp(query @ token[model.place[read[j]], 2] + w["distance"][now - j]) for j in window]
            seen = sum(f * token[model.place[read[j]], 3] for f, j in zip(force, window)) / sum(force)
            hidden = np.tanh(own + seen)
            kind, slot = divmod(int(model.place[target]), likelihood.SLOTS)
            for out, bias, chosen in ((w["class"], w["class_bias"], kind), (w["slot"][kind], w["slot_bias"][kind], slot)):
                logits = hidden @ out + bias
                total += logits[chosen] - math.log(np.exp(logits).sum())
            total += model.inside[target]
        expected.append(total / math.log(10))
    assert np.allclose(model.log10_probability(texts), expected, rtol=1e-3, atol=1e-3)


def test_slopes_equal_differences():
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 20, n) for n in (5, 40)]
    model = likelihood.new_model(np.ones(21))
    windows = likelihood.windows_of(texts, model.place)
    slopes = likelihood._slopes(model, windows)

    def loss() -> float:
        return -model.log10_probability(texts).sum() * math.log(10) / (sum(map(len, texts)) + len(texts))

    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights, was = model.weights[name], model.weights[name][at]
        weights[at] = was + 0.05
        more = loss()
        weights[at] = was - 0.05
        less = loss()
        weights[at] = was
        assert math.isclose((more - less) / 0.1, slope[at], rel_tol=0.05, abs_tol=1e-4), name


def test_words_are_encoded_as_in_running_text():
    ranks = likelihood.load_ranks()
    encoder = likelihood.Encoder(ranks)
    texts = ["The cat's hat, the cat's 12 hats.\nÜber  all\t", "", " ", None, "cat", "x" * 3000, "a\u00a0b \u3000 c\u00a0\nd"]
    ids, first = encoder.encode(pa.array(texts))
    found = [encoder.encoding.decode(ids[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
    assert found == [" The cat's hat, the cat's 12 hats.\nÜber all", "", "", "", " cat", " " + "x" * 3000,
                     " a\u00a0b \u3000 c\u00a0\nd"]


def test_every_training_text_counts(spark, monkeypatch):
    # Made-up texts of one letter each.
    monkeypatch.setattr(likelihood, "STEPS", 1)
    monkeypatch.setattr(likelihood, "CLASSES", 1)
    monkeypatch.setattr(likelihood, "SLOTS", 5)
    rows = [(k, letter * (100 * k)) for k, letter in enumerate("abcdefgh", 1)]
    ranks = {bytes([k]): k for k in range(256)}
    texts = spark.createDataFrame(rows, "text_key long, text string").repartition(3)
    model = likelihood.fit_language_model(likelihood.encode_texts(texts, ranks), 256)
    assert {chr(k) for k in np.flatnonzero(model.place < 3)} == set("fgh")
    assert model.inside[ord("e")] > model.inside[ord("a")] > model.inside[ord("z")] + 3
    assert all(np.isfinite(w).all() for w in model.weights.values())


def test_attention_learns_from_every_text(spark):
    # Made-up texts: the last of many is the only one with the letters b and c.
    ranks = {bytes([k]): k for k in range(256)}
    texts = spark.range(4100).selectExpr("id AS text_key", "if(id = 4099, 'bcbcbcbc', 'a') AS text")
    encoded = likelihood.encode_texts(texts, ranks)
    model = likelihood.fit_language_model(encoded, 256)
    untrained = likelihood.new_model(likelihood.count_tokens(encoded, 256))
    moved = np.abs(model.weights["token"] - untrained.weights["token"]).max(axis=1)
    assert (moved[model.place[[ord("a"), ord("b"), ord("c")]]] > 1e-3).all()


def test_word_baseline(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "STEPS", 5)
    texts = [(k, f"The cat  sat\non mat{k % 5}") for k in range(30)] + [(3, None), (None, "new words"), (7, ""), (7, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = likelihood.score_documents(docs).collect()
    assert len(found) == len(texts)
    learned = {r.doc_id for r in found if not r.held_out}
    words = [((k, t), [*(t or "").lower().split(), None]) for k, t in texts]
    counts = Counter(w for (k, _), own in words if k in learned for w in own)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((k or -1, len(own), sum(w in counts for w in own), round(sum(
        math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own), 6)) for (k, _), own in words)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in found)
    assert likelihood.score_documents(docs.limit(0)).count() == 0
