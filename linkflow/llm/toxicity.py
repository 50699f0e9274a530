"""Score texts for toxicity with a linear classifier on character n-grams.

A feature is the presence of one hashed character n-gram.  Its value is the
naive Bayes log-count ratio: the log of how much more often toxic texts hold it
than clean ones.  A logistic regression on these scaled features learns how far
to trust each.  Only n-grams whose counts differ between the classes beyond
chance take part, so a long clean text does not collect noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from linkflow.llm.corpus import durable, read_corpus, remainder_of_id, text_of

#: Lengths of the n-grams.  They may span the edge of a word, which is one space.
ORDERS = (5, 7)
#: n-grams are hashed to so many bits.
BITS = 20
#: Characters looked at together.
CHUNK = 1 << 19
#: Least log-likelihood ratio (G squared) for a feature to take part, and least
#: size of its log-count ratio.
SIGNIFICANCE, LEAST_RATIO = 12.0, 1.0
#: Score from which a text counts as toxic.
THRESHOLD = 0.3

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Digits, lower-case letters and everything beyond ASCII belong to words.
_WORD = np.zeros(129, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the selected features (ascending ids), and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Lower-cased texts in portions of about ``CHUNK`` characters, long ones cut with overlap."""
    owners, pieces, size = [], [], 0
    for k, text in enumerate(texts):
        text = text.lower()
        for at in range(0, max(len(text) - max(ORDERS) + 1, 1), CHUNK):
            piece = text[at:at + CHUNK + max(ORDERS) - 1]
            owners.append(k)
            pieces.append(piece)
            size += len(piece)
            if size >= CHUNK:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def present_grams(texts: list[str], wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct ``(text index << BITS) + n-gram`` of all texts, ascending.

    ``wanted`` marks the n-grams to report; without it all are.
    """
    gap = " " * max(ORDERS)
    found = [np.empty(0, np.int64)]
    for owners, pieces in _pieces(texts):
        joined = np.frombuffer((gap + gap.join(pieces) + gap).encode("utf-32-le", "replace"), np.uint32)
        letters = np.where(_WORD[np.minimum(joined, 128)], joined, 32).astype(np.uint64) + np.uint64(1)
        starts = len(gap) + np.cumsum([0] + [len(p) + len(gap) for p in pieces[:-1]])
        for n in ORDERS:
            total = np.full(len(letters) - n + 1, n, np.uint64)
            for k in range(n):
                total = (total + letters[k:len(letters) - n + 1 + k]) * _FACTOR
            total = (total ^ (total >> np.uint64(29))) * _FACTOR
            grams = (total >> np.uint64(64 - BITS)).astype(np.int64)
            at = np.flatnonzero(wanted[grams]) if wanted is not None else np.arange(len(grams))
            # A gram that begins in the gap before a text belongs to that text.
            owner = np.searchsorted(starts - (n - 1), at, side="right") - 1
            at, owner = at[owner >= 0], owner[owner >= 0]
            found.append(np.unique((np.asarray(owners, np.int64)[owner] << BITS) + grams[at]))
    return np.unique(np.concatenate(found))


def _significant(labelled: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """``gram, toxic, clean``: the n-grams whose counts differ between the classes, with them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for toxic in (0, 1):
                texts = batch["text"][batch["toxic"] == toxic].tolist()
                for at in range(0, len(texts), 200):
                    grams = present_grams(texts[at:at + 200]) & ((1 << BITS) - 1)
                    held[toxic] += np.bincount(grams, minlength=1 << BITS)
        seen = np.flatnonzero(held.any(axis=0))
        yield pd.DataFrame({"gram": seen, "toxic": held[1, seen], "clean": held[0, seen]})

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = batch["toxic"].to_numpy(), batch["clean"].to_numpy(), n_toxic, n_clean
            yield batch[(_surprise(*seen) >= SIGNIFICANCE) & (np.abs(_log_ratio(*seen)) >= LEAST_RATIO)]

    shape = "gram long, toxic long, clean long"
    return labelled.coalesce(8).mapInPandas(count, shape).groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
    ).filter("toxic + clean >= 3").mapInPandas(select, shape)


def _log_ratio(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Naive Bayes log-count ratio of each n-gram, counts smoothed by one."""
    return np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))


def _surprise(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of each n-gram's counts against no difference between classes."""
    share = (toxic + clean) / (n_toxic + n_clean)

    def term(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12))

    return 2 * (term(toxic, n_toxic * share) + term(clean, n_clean * share)
                + term(n_toxic - toxic, n_toxic * (1 - share))
                + term(n_clean - clean, n_clean * (1 - share)))


def _regress(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, penalty: float = 1.0,
             steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on present features of given values, by AdaGrad."""
    column = np.concatenate([np.empty(0, np.int32), *rows])
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    value = values[column]
    rate = labels.mean()
    weights, bias = np.zeros(len(values)), float(np.log(rate / (1 - rate)))
    speed, bias_speed = np.full(len(values), 1e-8), 1e-8
    for _ in range(steps):
        margin = np.bincount(owner, weights[column] * value, minlength=len(rows)) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels
        slope = np.bincount(column, error[owner] * value, minlength=len(values)) + penalty * weights
        speed += slope**2
        weights -= 0.1 * slope / np.sqrt(speed)
        bias_speed += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(bias_speed)
    return weights * values, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
    """Learn from the texts of ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` marks.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id, so the fit costs the same at any corpus size.  Labels that are
    null are left out; if an id has several, the highest counts.  Without
    examples of both classes the model knows only the share of toxic texts.
    """
    marked = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    labelled = durable(
        docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["doc_id"]))
    sizes = dict(labelled.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    if not n_toxic or not n_clean:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)
    significant = _significant(labelled, n_toxic, n_clean).toPandas().sort_values("gram")
    chosen_grams, toxic, clean = (significant[c].to_numpy() for c in ("gram", "toxic", "clean"))
    place = np.full(1 << BITS, -1, np.int32)
    place[chosen_grams] = np.arange(len(chosen_grams))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = place >= 0
        for batch in batches:
            present = present_grams(batch["text"].tolist(), wanted)
            first = np.searchsorted(present, np.arange(len(batch) + 1) << BITS)
            grams = present & ((1 << BITS) - 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "grams": [place[grams[a:b]] for a, b in zip(first[:-1], first[1:])]})

    rows = labelled.mapInPandas(keep, "doc_id long, toxic int, grams array<int>").toPandas()
    rows = rows.sort_values("doc_id")
    weights, bias = _regress(
        [np.asarray(g, np.int32) for g in rows["grams"]],
        _log_ratio(toxic, clean, n_toxic, n_clean), rows["toxic"].to_numpy(float))
    return ToxicityModel(chosen_grams, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 for each whole text.

    Null and empty texts get the score of a text without any known n-gram;
    repeated rows are kept; a column of ``docs`` called ``score`` is replaced.
    """
    weight = np.zeros(1 << BITS)
    weight[model.features] = model.weights

    @pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        present = present_grams(texts.tolist(), weight != 0)
        margin = model.bias + np.bincount(
            present >> BITS, weight[present & ((1 << BITS) - 1)], minlength=len(texts))
        return pd.Series(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return docs.withColumn("score", score(text_of(text_col)))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from; a quarter of all ids is held out for tests."""
    return labels.filter(remainder_of_id("doc_id", 4) != 2)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(read_corpus(spark, data_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", (remainder_of_id("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
