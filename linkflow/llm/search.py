"""Rank documents for many short queries at once, by presence masks.

Documents are indexed in parts.  For every query term a part knows which of its
documents hold it, as a bitmap.  The bitmaps of one query's terms give each
document a mask of the terms it matches.  A mask bounds the score of all its
documents, so masks are evaluated from the highest bound down, until no other
one can reach the best documents found.  Parts report only their best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.llm.corpus import durable, read_corpus, text_of
from linkflow.llm.grams import alphabet, text_bytes, words_of

#: Terms are ASCII letters and digits, and everything beyond ASCII.
TERMS = alphabet([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Query terms that are searched for in one pass over the documents.
TERMS_A_PASS = 1 << 20
#: Bytes of text in a part of the index.
PART = 1 << 24

_LAST_ID = (1 << 63) - 1


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts of queries by their distinct terms."""
    for batch in batches:
        words, _, first = words_of(*text_bytes(batch["text"]), TERMS)
        own = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["item_id"], batch["item_key"], pa.array([t.tobytes() for t in own], pa.binary()),
             pa.array([len(t) for t in own], pa.int64())], ["item_id", "item_key", "terms", "n_terms"])


def _indexer(terms: np.ndarray, size: int):
    """Index parts of the documents: who holds which of ``terms``, and how often."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            ids, at = batch["id"].to_numpy(zero_copy_only=False), 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
                words, _, first = words_of(data, bounds[at:end + 1], TERMS)
                lengths = np.diff(first)
                document = np.repeat(np.arange(end - at), lengths)
                term = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                known = terms[term] == words
                held, times = np.unique(term[known] * (end - at) + document[known], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], kind) for x, kind in (
                        (int((lengths > 0).sum()), pa.int64()), (int(lengths.sum()), pa.int64()),
                        (ids[at:end].tobytes(), pa.binary()), (lengths.tobytes(), pa.binary()),
                        ((held // (end - at)).astype(np.int32).tobytes(), pa.binary()),
                        ((held % (end - at)).astype(np.int32).tobytes(), pa.binary()),
                        (times.astype(np.int32).tobytes(), pa.binary()))],
                    ["n_docs", "n_words", "ids", "lengths", "term", "document", "times"])
                at = end

    return index


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each part hold a term."""
    for batch in batches:
        for part in batch["term"]:
            term, holders = np.unique(np.frombuffer(part.as_py(), np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(holders)], ["term", "holders"])


def _best(documents: list[np.ndarray], gains: list[np.ndarray], ids: np.ndarray,
          top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` best documents of a part for one query, and their scores.

    ``documents`` and ``gains`` say for each of its terms who holds it (ascending)
    and what that adds to the score.
    """
    masks = np.zeros((len(ids), -(-len(documents) // 64)), np.uint64)
    for k, holders in enumerate(documents):
        masks[holders, k // 64] |= np.uint64(1 << k % 64)
    matching = np.flatnonzero(masks.any(axis=1))
    masks = masks[matching]
    order = np.lexsort(masks.T)
    masks, matching = masks[order], matching[order]
    first = np.flatnonzero(np.append(True, (masks[1:] != masks[:-1]).any(axis=1))) if len(masks) else order
    bound = np.zeros(len(first), np.int64)
    for k, gain in enumerate(gains):
        held = masks[first, k // 64] >> np.uint64(k % 64) & np.uint64(1)
        bound += held.astype(np.int64) * (gain.max() if len(gain) else 0)
    by_bound = np.argsort(-bound, kind="stable")
    end = np.append(first[1:], len(masks))
    found, scores, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, top
    while at < len(by_bound):
        if len(found) == top and scores[-1] > bound[by_bound[at]]:
            break
        group = by_bound[at:at + step]
        new = np.concatenate([matching[first[g]:end[g]] for g in group])
        score = np.zeros(len(new), np.int64)
        for holders, gain in zip(documents, gains):
            if len(holders):
                place = np.minimum(np.searchsorted(holders, new), len(holders) - 1)
                score += np.where(holders[place] == new, gain[place], 0)
        found, scores = np.append(found, new[score > 0]), np.append(scores, score[score > 0])
        best = np.lexsort((ids[found], -scores))[:top]
        found, scores = found[best], scores[best]
        at, step = at + step, step * 2
    return found, scores


def _searcher(queries: list[Row], terms: np.ndarray, weights: np.ndarray, n_docs: int, n_words: int,
              top: int):
    """The best documents of each part for each query."""
    wanted = [np.searchsorted(terms, np.frombuffer(q["terms"], np.uint64)) for q in queries]
    kinds = [("item", np.int32), ("id", np.int64), ("score", np.int64)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids, lengths = np.frombuffer(part["ids"], np.int64), np.frombuffer(part["lengths"], np.int64)
                term, document = np.frombuffer(part["term"], np.int32), np.frombuffer(part["document"], np.int32)
                times = np.frombuffer(part["times"], np.int32).astype(np.int64)
                damping = 50 + 50 * lengths * n_docs // n_words
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * damping[document]))
                first = np.searchsorted(term, np.arange(len(terms) + 1))
                for item, own in enumerate(wanted):
                    found, scores = _best([document[first[t]:first[t + 1]] for t in own],
                                          [gain[first[t]:first[t + 1]] for t in own], ids, top)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.from_numpy_dtype(kind)) for x, (_, kind) in zip(
                            (np.full(len(found), item), ids[found], scores), kinds)], [k for k, _ in kinds])

    return search


def _ranked(rows: DataFrame, keys: list, top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """For each of ``items`` its ``top`` best documents: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z
    count as a-z.  Each term of an item counts once, by its rarity among all
    documents that have terms, with a share that grows with its occurrences and
    shrinks with the document's length against the mean.  Scores are whole
    numbers.  Documents that score 0 are left out, so an item may have fewer.
    Equal scores go by the smaller ``doc_id``, null ids last.

    Null and empty texts match nothing, as documents and as items.  Repeated
    documents rank one after the other; repeated items count once, while items
    that share an id but not the text are ranked apart.  An empty table on
    either side gives no rows; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
                        text_of(text_col).alias("text"))
    queries = items.select(F.col(item_col).alias("item_id"), text_of("text").alias("text")).distinct()
    kind = queries.schema["item_id"].dataType.simpleString()
    queries = durable(queries.withColumn("item_key", F.md5("text")).mapInArrow(
        _query_terms, f"item_id {kind}, item_key string, terms binary, n_terms long")).filter("n_terms > 0")
    n_terms = queries.agg(F.sum("n_terms")).first()[0] or 0
    passes = -(-n_terms // TERMS_A_PASS)
    own_pass = F.pmod(F.xxhash64("item_id", "item_key"), F.lit(max(passes, 1)))

    results = []
    for k in range(passes):
        wanted = queries.filter(own_pass == k).collect()
        if not wanted:
            continue
        terms = np.unique(np.frombuffer(b"".join(q["terms"] for q in wanted), np.uint64))
        index = durable(texts.mapInArrow(
            _indexer(terms, PART), "n_docs long, n_words long, ids binary, lengths binary, "
                                   "term binary, document binary, times binary"))
        n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
        if not n_words:
            continue
        holders = np.zeros(len(terms), np.int64)
        for row in (index.select("term").mapInArrow(_holders, "term int, holders long")
                    .groupBy("term").agg(F.sum("holders").alias("holders")).collect()):
            holders[row["term"]] = row["holders"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1)))
                            for h in holders], np.int64)
        best = index.mapInArrow(_searcher(wanted, terms, weights, n_docs, n_words, top),
                                "item int, id long, score long")
        # First within a share of the parts, so that no item's candidates all meet in one task.
        best = _ranked(best, ["item", F.pmod(F.xxhash64("id"), F.lit(64))], top)
        names = docs.sparkSession.createDataFrame(
            [(i, q["item_id"]) for i, q in enumerate(wanted)], f"item int, item_id {kind}")
        results.append(_ranked(best, ["item"], top).join(F.broadcast(names), "item").select(
            "item_id", "rank", F.when(F.col("id") < _LAST_ID, F.col("id")).alias("doc_id"), "score"))
    if not results:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best of all ``documents`` for every ``benchmark`` item."""
    return ranked_search(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
