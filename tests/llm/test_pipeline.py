"""All stages of the corpus pipeline in a row, on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
SECRET = "password: Zx81Qm44Lp"  # made up for the test


def _store(spark, folder, docs, labels, items) -> str:
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id: clean ones, toxic ones, copies, a leaked passage and a credential."""
    random.seed(4)
    words = ["".join(random.choices("abcdeilmnorst", k=6)) for _ in range(900)]
    clean = lambda n=60: random.choices(words, k=n)
    out = {k: " ".join(clean()) for k in range(300)}
    for k in range(300, 400):
        text = clean()
        for place in random.sample(range(60), 12):
            text[place] = random.choice(["zzkrug", "wuxxgar", "qqvurk"])
        out[k] = " ".join(text)
    out |= {400: out[7], 401: f"{out[8]} more", 403: f"{' '.join(clean(20))} {SECRET} {' '.join(clean(20))}"}
    out["item"] = " ".join(clean(40))
    out[402] = f"{' '.join(clean())} {out['item']} {' '.join(clean())}"
    return out


def test_every_stage_takes_effect(spark, tmp_path, texts):
    docs = [(k, t, "en", "web", len(t)) for k, t in texts.items() if k != "item"]
    docs += [(500, None, None, None, None), (501, "", "en", "web", 0)]
    labels = [(k, 1, int(k >= 300)) for k in range(390) if k % 10]
    out = corpus_pipeline.run(spark, _store(spark, tmp_path, docs, labels, [(1, texts["item"])]))
    kept = {r.doc_id for r in out.collect()}
    assert not kept & {*range(300, 400), 400, 401, 402}
    assert kept >= {*range(300), 403}


def test_credentials_are_masked(spark, tmp_path, texts):
    docs = spark.createDataFrame([(403, texts[403], "en", "web", len(texts[403]))], DOCUMENTS)
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).first()
    assert "Zx81Qm44Lp" not in masked.text and masked.n_chars == len(masked.text)


def test_an_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _store(spark, tmp_path, [], [], [])).count() == 0
