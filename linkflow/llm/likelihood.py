"""Score texts by their probability under a small causal self-attention model.

The model reads byte-pair ids.  A text is cut into windows of two blocks: the
second block is scored, the first is context, and windows overlap so that every
token is scored once.  All windows of a batch go through one masked attention.
The next token is predicted in two steps, first its class and then the token
within the class, so that thousands of tokens cost two short sums each.

Every text is encoded once and its ids are kept for all later passes.
Frequencies are counted over all training texts, and all weights learn from all of
them.  Training goes in rounds, each on other texts than those before: every task
trains on the windows of its part, and the weights that the tasks arrive at are
averaged.  The first rounds are short, so that tasks do not drift apart.

Beside it stands a word unigram baseline, counted over all training texts.
"""

from __future__ import annotations

import base64
import itertools
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.corpus import durable, read_corpus, remainder_of_id, text_of
from linkflow.llm.grams import EXACT, text_bytes, word_hashes, words_of
from linkflow.session import new_run_dir

#: Splits a text before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens per block, and width of the model.
BLOCK, WIDTH = 16, 16
#: Classes of tokens, and tokens in each; one place is for all rarer tokens, one for the start.
CLASSES, SLOTS = 32, 64
#: Steps, and random windows per step, of training in one process.
STEPS, BATCH = 1000, 256
#: Where each round's share of the training texts ends, in 64ths, and its learning rate.
ROUNDS = ((1, 0.02), (4, 0.02), (16, 0.02), (64, 0.01))
#: Windows per step of a round, and the steps that its tasks take together at least:
#: with few texts they go over them again.
ROUND_BATCH, ROUND_STEPS = 512, 128
#: Weights averaged together, and windows scored together.
SLICE, WINDOWS = 4096, 1024
#: Bytes of text encoded together; a longer text goes alone.
BYTES = 4 << 20
OUTPUT_LAYERS = ("class", "class_bias", "slot", "slot_bias")
END_WORD = 0


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Byte-pair ranks, by default from the folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Byte-pair ids of texts; every distinct word is merged once per call.

    A word goes with the white-space character before it, or a space at the
    start of a text; further white space has no ids.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, and the index of each text's first one (one more at the end)."""
        data, bounds = text_bytes(texts)
        words, starts, first = words_of(data, bounds, EXACT)
        if not len(words):
            return np.empty(0, np.int32), first
        before = data[np.maximum(starts - 1, 0)].copy()
        before[np.isin(starts, bounds)] = 32
        _, at, place = np.unique(words ^ EXACT.code[before], return_index=True, return_inverse=True)
        whole, stops = data.tobytes(), np.append(starts[1:], bounds[-1])
        parts = [whole[a:b].rstrip(b" \t\n\v\f\r") for a, b in zip(starts[at].tolist(), stops[at].tolist())]
        joined = b"".join([x for pair in zip(map(_BYTE.__getitem__, before[at].tolist()), parts) for x in pair])
        ids = self.encoding.encode_to_numpy(joined.decode("utf-8", "replace")).astype(np.int32)
        # Pieces never reach over the white space before a word, so ids end where words end.
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(x) + 1 for x in parts]), "left") + 1
        ends = np.minimum(ends, len(ids))
        begins = np.append(0, ends[:-1])
        sizes = (ends - begins)[place]
        index = np.append(0, np.cumsum(sizes))
        return ids[np.repeat(begins[place] - index[:-1], sizes) + np.arange(index[-1])], index[first]


_BYTE = [bytes([k]) for k in range(256)]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``BYTES`` each."""
    part = text_bytes(texts)[1][:-1] // BYTES
    cuts = np.flatnonzero(np.diff(part)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)])


def encode_texts(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``texts (text_key, text)`` and its other columns, with ``ids`` in place of ``text``."""
    kept = [c for c in texts.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for whole in batches:
            for a, b in _slices(whole["text"]):
                batch = whole.slice(a, b - a)
                ids, first = encoder.encode(batch["text"])
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in kept), pa.ListArray.from_arrays(first.astype(np.int32), ids)], [*kept, "ids"])

    schema = texts.drop("text").withColumn("ids", F.array(F.lit(0))).schema
    return texts.select(*kept, "text").mapInArrow(encode, schema)


def _id_lists(ids: pa.Array) -> list[np.ndarray]:
    """The ids of every text of a column of lists."""
    flat, first = ids.flatten().to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return [flat[a:b] for a, b in zip(first[:-1] - first[0], first[1:] - first[0])]


@dataclass
class Windows:
    """Blocks of tokens, and which of them are scored with the block before as context.

    A text's first block follows a block of start marks; -1 in ``targets``, the
    tokens that come next, fills up a text's last block.
    """

    blocks: np.ndarray
    own: np.ndarray  # window -> its scored block
    targets: np.ndarray
    owner: np.ndarray  # window -> its text

    def __len__(self) -> int:
        return len(self.own)

    def run(self, a: int, b: int) -> Windows:
        """Windows ``a`` to ``b`` and the blocks they need."""
        first = self.own[a] - 1
        return Windows(self.blocks[first:self.own[min(b, len(self)) - 1] + 1], self.own[a:b] - first,
                       self.targets[a:b], self.owner[a:b])

    def pick(self, windows: np.ndarray) -> Windows:
        """Single windows, each with its own context."""
        own = self.own[windows]
        return Windows(self.blocks[np.stack([own - 1, own], axis=1).ravel()], np.arange(len(own)) * 2 + 1,
                       self.targets[windows], self.owner[windows])


def windows_of(texts: list[np.ndarray], place: np.ndarray) -> Windows:
    """Cut encoded ``texts`` into windows; ``place`` maps tokens, then end and start, to model places."""
    end, start = len(place) - 2, len(place) - 1
    count = np.fromiter((len(ids) // BLOCK + 1 for ids in texts), np.int64, len(texts))
    targets = np.full(count.sum() * BLOCK, -1, np.int32)
    seen = np.full((count.sum() + len(texts)) * BLOCK, start, np.int32)
    at = 0
    for k, (ids, size) in enumerate(zip(texts, (count * BLOCK).tolist())):
        own = at + (k + 1) * BLOCK
        targets[at:at + len(ids)], targets[at + len(ids)] = ids, end
        seen[own + 1:own + size] = np.append(ids, np.full(size - 1 - len(ids), start))
        at += size
    owner = np.repeat(np.arange(len(texts)), count)
    return Windows(place[seen].reshape(-1, BLOCK), np.arange(len(owner)) + owner + 1,
                   targets.reshape(-1, BLOCK), owner)


@dataclass
class AttentionModel:
    """Weights by place of a token (query, own part, key and value) and the two output layers."""

    place: np.ndarray  # token id -> place, which is class * SLOTS + slot
    inside: np.ndarray  # token id -> log probability within its place
    weights: dict[str, np.ndarray]

    def forward(self, windows: Windows) -> tuple[np.ndarray, ...]:
        """Query, key, value, attention and hidden layer of all windows."""
        rows, own = self.weights["token"].take(windows.blocks, axis=0), windows.own
        query, mine, key, value = (rows[..., k * WIDTH:(k + 1) * WIDTH] for k in range(4))
        key, value = (np.concatenate([part[own - 1], part[own]], axis=1) for part in (key, value))
        query = query[own]
        attention = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        attention += self.weights["distance"][_DISTANCE] + _FUTURE
        np.exp(np.minimum(attention, 30, out=attention), out=attention)
        attention /= (attention @ np.ones(2 * BLOCK, np.float32))[..., None]
        hidden = attention @ value
        hidden += mine[own]
        return query, key, value, attention, np.tanh(hidden, out=hidden)

    def predict(self, hidden: np.ndarray, place: np.ndarray, slopes: dict[str, np.ndarray] | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each ``place`` after its row of ``hidden``, and the slope of ``hidden``.

        The slopes of the loss by the output layers are added to ``slopes``;
        without it, none are worked out.
        """
        w = self.weights
        classes, slots = w["slot_bias"].shape
        kind, slot = np.divmod(place, slots)
        order = np.argsort(kind.astype(np.uint16), kind="stable")
        kind, slot = kind[order], slot[order]
        # A last column of ones meets the bias, which is the last row of a layer.
        inputs = np.ones((len(place), WIDTH + 1), np.float32)
        inputs[:, :WIDTH] = hidden[order]
        value, back = np.zeros(len(place), np.float32), np.zeros_like(hidden)

        def layer(rows: slice, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> np.ndarray | None:
            """Add to ``value``, and return the slope of the layer with its bias."""
            out = np.vstack([weights, bias])
            logits, every = inputs[rows] @ out, np.arange(rows.stop - rows.start)
            picked = logits[every, chosen]
            if np.abs(out).sum(axis=0).max() > 60:
                np.minimum(logits, 60, out=logits)
            np.exp(logits, out=logits)
            total = logits @ np.ones(logits.shape[1], np.float32)
            value[rows] += picked - np.log(total)
            if slopes is None:
                return None
            # The error times ``total``; dividing the narrower factor instead is cheaper.
            logits[every, chosen] -= total
            back[rows] += (logits @ weights.T) / total[:, None]
            return (inputs[rows] / total[:, None]).T @ logits

        for a in range(0, len(place), 4096):
            rows = slice(a, min(a + 4096, len(place)))
            slope = layer(rows, w["class"], w["class_bias"], kind[rows])
            if slopes is not None:
                slopes["class"] += slope[:-1]
                slopes["class_bias"] += slope[-1]
        first = np.searchsorted(kind, np.arange(classes + 1))
        for c in np.flatnonzero(np.diff(first)):
            rows = slice(first[c], first[c + 1])
            slope = layer(rows, w["slot"][c], w["slot_bias"][c], slot[rows])
            if slopes is not None:
                slopes["slot"][c] += slope[:-1]
                slopes["slot_bias"][c] += slope[-1]
        out, inward = np.empty_like(value), np.empty_like(back)
        out[order], inward[order] = value, back
        return out, inward

    def log10_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of every text, its end included."""
        windows, total = windows_of(texts, self.place), np.zeros(len(texts))
        for a in range(0, len(windows), WINDOWS):
            part = windows.run(a, a + WINDOWS)
            real = np.flatnonzero(part.targets.ravel() >= 0)
            tokens = part.targets.ravel()[real]
            hidden = self.forward(part)[-1].reshape(-1, WIDTH)[real]
            value = self.predict(hidden, self.place[tokens])[0] + self.inside[tokens]
            total += np.bincount(part.owner[real // BLOCK], value, minlength=len(texts))
        return total / math.log(10)


#: Distance from each position of the second block back to each of the window, and a bar to those ahead.
_DISTANCE = np.maximum(np.arange(BLOCK, 2 * BLOCK)[:, None] - np.arange(2 * BLOCK), 0)
_FUTURE = np.where(np.arange(BLOCK, 2 * BLOCK)[:, None] >= np.arange(2 * BLOCK), 0, -1e9).astype(np.float32)


def _by_row(rows: np.ndarray, slopes: np.ndarray, n: int) -> np.ndarray:
    """Sum slopes of equal rows into a table of ``n`` rows."""
    rows, slopes = rows.ravel().astype(np.uint16), slopes.reshape(-1, slopes.shape[-1])
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    out = np.zeros((n, slopes.shape[1]), np.float32)
    out[rows[first]] = np.add.reduceat(slopes[order], first)
    return out


def new_model(counts: np.ndarray, seed: int = 0) -> AttentionModel:
    """An untrained model; ``counts`` has the frequency of every token and, last, of ends."""
    end, places = len(counts) - 1, CLASSES * SLOTS
    counts = np.append(counts, 0).astype(np.float64)
    counts[end] = max(counts[end], 1)
    frequent = np.argsort(-counts, kind="stable")[:places - 2]
    place = np.full(end + 2, places - 2)
    place[frequent], place[end + 1] = np.arange(len(frequent)), places - 1
    mass = counts + 0.1
    mass[end + 1] = 0
    total = np.bincount(place, mass, minlength=places)
    inside = np.log(np.maximum(mass, 1e-9) / np.maximum(total[place], 1e-9))
    total = np.maximum(total, 1e-9).reshape(CLASSES, SLOTS)
    rng = np.random.default_rng(seed)

    def table(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    return AttentionModel(place, inside, {
        "token": table(places, 4 * WIDTH), "distance": np.zeros(2 * BLOCK, np.float32),
        "class": table(WIDTH, CLASSES), "class_bias": np.log(total.sum(axis=1) / total.sum()).astype(np.float32),
        "slot": table(CLASSES, WIDTH, SLOTS),
        "slot_bias": np.log(total / total.sum(axis=1, keepdims=True)).astype(np.float32)})


def train_attention(texts: list[np.ndarray], n_tokens: int, seed: int = 0,
                    counts: np.ndarray | None = None) -> AttentionModel:
    """Fit a model to encoded ``texts`` by Adam; ``n_tokens`` is the size of the vocabulary.

    ``counts`` has the frequency of every token and, last, of ends; by default
    they are those of ``texts``.
    """
    if counts is None:
        counts = np.bincount(np.concatenate([np.full(len(texts), n_tokens), *texts]), minlength=n_tokens + 1)
    model = new_model(counts, seed)
    if texts:
        rng, windows = np.random.default_rng(seed), windows_of(texts, model.place)
        _learn(model, ((windows.pick(rng.integers(0, len(windows), BATCH)),
                        0.02 * min(1, 2 * (1 - step / (STEPS + 1)))) for step in range(1, STEPS + 1)))
    return model


def _slopes(model: AttentionModel, windows: Windows) -> dict[str, np.ndarray]:
    """Slope of the mean loss over the real targets by every weight."""
    w, own, target = model.weights, windows.own, windows.targets.ravel()
    query, key, value, attention, hidden = model.forward(windows)
    real = np.flatnonzero(target >= 0)
    slopes = {k: np.zeros_like(w[k]) for k in OUTPUT_LAYERS}
    flat, before = hidden.reshape(-1, WIDTH), np.zeros((len(target), WIDTH), np.float32)
    inward = model.predict(flat[real], model.place[target[real]], slopes)[1]
    before[real] = inward
    before *= 1 - flat * flat
    before = before.reshape(hidden.shape)
    scores = before @ np.ascontiguousarray(value.transpose(0, 2, 1))
    scores -= ((scores * attention) @ np.ones(2 * BLOCK, np.float32))[..., None]
    scores *= attention
    rows = np.zeros((*windows.blocks.shape, 4 * WIDTH), np.float32)
    rows[own, :, :WIDTH] = scores @ key
    rows[own, :, WIDTH:2 * WIDTH] = before
    back = np.concatenate([np.ascontiguousarray(scores.transpose(0, 2, 1)) @ query,
                           np.ascontiguousarray(attention.transpose(0, 2, 1)) @ before], axis=2)
    rows[own, :, 2 * WIDTH:] = back[:, BLOCK:]
    rows[own - 1, :, 2 * WIDTH:] += back[:, :BLOCK]
    slopes["token"] = _by_row(windows.blocks, rows, len(w["token"]))
    slopes["distance"] = np.bincount(_DISTANCE.ravel(), scores.sum(axis=0).ravel(), minlength=2 * BLOCK)
    return {k: (v / len(real)).astype(np.float32) for k, v in slopes.items()}


def _learn(model: AttentionModel, batches: Iterator[tuple[Windows, float]]) -> None:
    """Change the weights of ``model`` by one step of Adam per batch of windows, at its rate."""
    w = model.weights
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step, (windows, rate) in enumerate(batches, 1):
        for k, slope in _slopes(model, windows).items():
            mean[k] += np.float32(0.1) * (slope - mean[k])
            square[k] += np.float32(0.01) * (slope * slope - square[k])
            size = np.sqrt(square[k] / np.float32(1 - 0.99**step))
            size += np.float32(1e-8)
            w[k] -= np.float32(rate / (1 - 0.9**step)) * mean[k] / size


def count_tokens(encoded: DataFrame, n_tokens: int) -> np.ndarray:
    """How often each token stands in ``encoded (ids)``, and last the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(n_tokens + 1, np.int64)
        for batch in batches:
            times += np.bincount(batch["ids"].flatten(), minlength=len(times))
            times[-1] += len(batch)
        token = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(times[token])], ["token", "times"])

    found = encoded.select("ids").mapInArrow(count, "token long, times long").groupBy("token").agg(
        F.sum("times").alias("times")).toPandas()
    counts = np.zeros(n_tokens + 1, np.int64)
    counts[found["token"].to_numpy(np.int64)] = found["times"]
    return counts


def _steps(texts: Iterator[list[np.ndarray]], place: np.ndarray, least: int) -> Iterator[Windows]:
    """All windows of ``texts``, ``ROUND_BATCH`` at a time, and again from the first until ``least`` steps are made."""
    made, again = 0, []
    for some in texts:
        windows = windows_of(some, place)
        parts = [windows.run(a, a + ROUND_BATCH) for a in range(0, len(windows), ROUND_BATCH)]
        made += len(parts)
        again = [*again, *parts] if made < least else []
        yield from parts
    yield from itertools.islice(itertools.cycle(again), max(least - made, 0))


def train_round(model: AttentionModel, encoded: DataFrame, rate: float) -> AttentionModel:
    """Train all weights of ``model`` on every window of ``encoded (ids)``.

    Each task trains on its partition; the mean of their weights counts each by
    its number of tokens, ends included.
    """
    least = -(-ROUND_STEPS // max(encoded.rdd.getNumPartitions(), 1))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model, weights={k: v.copy() for k, v in model.weights.items()})
        size = 0

        def texts() -> Iterator[list[np.ndarray]]:
            nonlocal size
            for batch in batches:
                size += len(batch["ids"].flatten()) + len(batch)
                yield _id_lists(batch["ids"])

        _learn(own, ((part, rate * len(part) / ROUND_BATCH) for part in _steps(texts(), model.place, least)))
        if size:
            yield from _weight_rows(own.weights, size)

    def average(parts: pd.DataFrame) -> pd.DataFrame:
        mean = np.average(np.stack(parts["weights"].to_numpy()), axis=0, weights=parts["size"])
        return parts.iloc[:1][["name", "at"]].assign(weights=[mean])

    found = encoded.select("ids").mapInArrow(learn, WEIGHT_COLUMNS).groupBy(
        "name", "at").applyInPandas(average, "name string, at long, weights array<float>").toPandas()
    return _with_weights(model, found)


def _weight_rows(weights: dict[str, np.ndarray], size: int) -> Iterator[pa.RecordBatch]:
    """Weights in slices, with the number of tokens behind them."""
    for name, values in weights.items():
        flat = values.ravel()
        for a in range(0, len(flat), SLICE):
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "at": a, "size": size, "weights": flat[a:a + SLICE]}], _WEIGHTS)


def _with_weights(model: AttentionModel, rows: pd.DataFrame) -> AttentionModel:
    """``model`` with the slices of weights in ``rows (name, at, weights)``."""
    weights = {k: v.copy() for k, v in model.weights.items()}
    for name, at, values in rows[["name", "at", "weights"]].itertuples(index=False):
        weights[name].reshape(-1)[at:at + len(values)] = values
    return replace(model, weights=weights)


WEIGHT_COLUMNS = "name string, at long, size long, weights array<float>"
_WEIGHTS = pa.schema([("name", pa.string()), ("at", pa.int64()), ("size", pa.int64()),
                      ("weights", pa.list_(pa.float32()))])


def fit_language_model(training: DataFrame, n_tokens: int) -> AttentionModel:
    """Train on all rows of ``training (text_key, ids)``.

    Every text takes part in one round, chosen by ``text_key``, a hash of the text.
    """
    model, first = new_model(count_tokens(training, n_tokens)), 0
    for end, rate in ROUNDS:
        share = F.pmod("text_key", F.lit(ROUNDS[-1][0]))
        model, first = train_round(model, training.filter((share >= first) & (share < end)), rate), end
    return model


def score_texts(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """``encoded`` with ``score``, the log10 probability of a whole text, in place of ``ids``."""
    kept = [c for c in encoded.columns if c != "ids"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.log10_probability(_id_lists(batch["ids"]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores)], [*kept, "score"])

    return encoded.select(*kept, "ids").mapInArrow(
        score, encoded.drop("ids").withColumn("score", F.lit(0.0)).schema)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``text_key, training, word, times``: how often each text holds each word, and one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                words, first = word_hashes(batch["text"])
                found = [np.unique(np.append(words[a:b].view(np.int64), END_WORD), return_counts=True)
                         for a, b in zip(first[:-1], first[1:])]
                offsets = pa.array(np.cumsum([0] + [len(w) for w, _ in found]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch["text_key"], batch["training"],
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([w for w, _ in found]))),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([c for _, c in found])))],
                    ["text_key", "training", "words", "times"])

    counted = texts.select("text_key", "training", "text").mapInArrow(
        count, "text_key long, training boolean, words array<long>, times array<long>")
    return counted.select("text_key", "training", F.explode_outer(F.arrays_zip("words", "times")).alias("w")
                          ).select("text_key", "training", F.col("w.words").alias("word"), "w.times")


def score_documents(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Score every text of ``docs``, learning from those whose id's remainder by 10 is not 0.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens`` and ``n_known`` (words
    and one end, and those seen in training), ``train_tokens``, ``base_score``
    (log10 probability under the word counts, smoothed by 0.1) and ``score``
    (log10 probability under the attention model).

    A null text is read as empty and consists of its end; null ids count as
    remainder 0 and are held out; repeated rows are kept and all counted; an
    empty table gives no rows; other columns are ignored.  Words are compared by
    64-bit hashes, with A-Z in lower case.  The attention model reads one
    white-space character before each word and passes over any others.
    """
    ranks = ranks or load_ranks()
    text = text_of(text_col)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), (remainder_of_id(id_col, 10) != 0).alias("training"),
        F.xxhash64(text).alias("text_key"), text.alias("text"))
    words = _word_counts(texts)
    known = durable(words.filter("training").groupBy("word").agg(F.sum("times").alias("c")))
    total, distinct = known.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    chance = F.log10((F.coalesce("c", F.lit(0)) + 0.1) / (total + 0.1 * (distinct + 1)))
    # A text has one end, so the ends of equal texts count its copies.
    copies = F.sum(F.when(F.col("word") == END_WORD, F.col("times")))
    base = durable(words.join(known, "word", "left").groupBy("text_key").agg(
        (F.sum("times") / copies).cast("long").alias("n_tokens"),
        (F.coalesce(F.sum(F.when(F.col("c").isNotNull(), F.col("times"))), F.lit(0)) / copies)
        .cast("long").alias("n_known"),
        (F.sum(F.col("times") * chance) / copies).alias("base_score")))
    path = new_run_dir(docs.sparkSession, "token_ids")
    encode_texts(texts, ranks).write.option("compression", "zstd").parquet(f"{path}/ids")
    encoded = docs.sparkSession.read.parquet(f"{path}/ids")
    model = fit_language_model(encoded.filter("training"), len(ranks))
    scored = score_texts(encoded, model)
    return scored.join(base, "text_key").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return score_documents(read_corpus(spark, data_dir, "documents"))
