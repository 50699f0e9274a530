"""Remove passages that an earlier document already has, by level-wise doubling.

A passage is repeated only if its halves are.  So short windows of words are
compared first, and those that several documents share alone are extended to
twice their length, until the wanted length is reached or none is left.  The
shortest level need not compare all windows: every longer window names one of
those it holds, the one with the least hash, so equal windows name equal ones.

Each level is one exchange.  Tasks send every window once for all of their
documents, however often it occurs, packed into arrays by hash; the answers go
to the documents.  A passage that a third of all documents share is therefore
one entry per task, and never a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.corpus import read_corpus, text_of
from linkflow.llm.grams import EXACT, mix, text_bytes, words_of

#: Longest window of the first level.
START = 8
#: Bytes of text that a task looks at together.
PART = 1 << 24
#: Groups of hashes per shuffle partition, to keep each one small.
GROUPS_PER_PARTITION = 4

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST_ID = (1 << 63) - 1


def window_lengths(words: int) -> list[int]:
    """Lengths of the levels: each is at most twice the one before, the last is ``words``."""
    lengths = [words]
    while lengths[0] > START:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved ``by`` places to the front, with zeros behind."""
    out = np.zeros_like(values)
    out[:max(0, len(values) - by)] = values[by:]
    return out


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on."""
    total, done = words, 1
    for bit in f"{length:b}"[1:]:
        total, done = mix(total * _ODD + _ahead(total, done)), done * 2
        if bit == "1":
            total, done = mix(total * _ODD + _ahead(words, done)), done + 1
    return total


class _Part:
    """Some documents' words, and the windows among them."""

    def __init__(self, texts: pa.Array):
        self.words, _, self.first = words_of(*text_bytes(texts), EXACT)
        self.document = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.words))

    def starts(self, length: int) -> np.ndarray:
        """Words from which a whole window fits into the document."""
        return np.flatnonzero(self.left >= length)

    def named(self, short: np.ndarray, at: np.ndarray, places: int) -> np.ndarray:
        """For windows that start ``at`` some words the short window each one names."""
        best, least = at.copy(), short[at]
        for k in range(1, places):
            lower = short[at + k] < least
            best[lower] = at[lower] + k
            least = np.minimum(least, short[at + k])
        return best

    def told(self, hashes: np.ndarray, at: np.ndarray, answers: pa.Array) -> np.ndarray:
        """Which windows ``at`` some words their document has an answer for."""
        answers = answers.combine_chunks() if isinstance(answers, pa.ChunkedArray) else answers
        owner = np.repeat(np.arange(len(answers)), answers.value_lengths().fill_null(0).to_numpy(False))
        known = answers.flatten().to_numpy(False).view(np.uint64)
        mark = lambda value, document: mix(value + document.astype(np.uint64) * _ODD)
        return np.isin(mark(hashes[at], self.document[at]), mark(known, owner))


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, _Part]]:
    for batch in batches:
        _, bounds = text_bytes(batch["text"])
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            part = batch.slice(at, end - at)
            yield part, _Part(part["text"])
            at = end


def _candidates(part: _Part, answers: pa.Array | None, lengths: list[int],
                level: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of this level's windows, and where those that may be repeated start."""
    length = lengths[level]
    hashes, at = _windows(part.words, length), part.starts(length)
    if level == 0:
        if len(lengths) > 1:
            at = np.unique(part.named(hashes, part.starts(lengths[1]), lengths[1] - length + 1))
        return hashes, at
    shorter = _windows(part.words, lengths[level - 1])
    if level == 1:
        at = at[part.told(shorter, part.named(shorter, at, length - lengths[0] + 1), answers)]
    else:
        at = at[part.told(shorter, at, answers)]
        at = at[part.told(shorter, at + length - lengths[level - 1], answers)]
    return hashes, at


def _announcer(lengths: list[int], level: int, groups: int, size: int):
    """Send each window of a task's documents once, with the least id that has it.

    Documents that share a window with another one of the same part get their
    answer here; it travels in groups of its own, below zero.
    """
    last = level == len(lengths) - 1
    names = ["hash_group", "ids", "hashes"]

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in _parts(batches, size):
            hashes, at = _candidates(part, batch["answers"] if level else None, lengths, level)
            if not len(at):
                continue
            ids = batch["id"].to_numpy(zero_copy_only=False)
            value, owner = hashes[at], ids[part.document[at]]
            order = np.lexsort((owner, value))
            value, owner = value[order], owner[order]
            new = np.append(True, value[1:] != value[:-1])
            other = np.append(False, ~new[1:] & (owner[1:] != owner[:-1]))
            run = np.cumsum(new) - 1
            shared = owner != owner[new][run] if last else (np.bincount(run, other) > 0)[run]
            told = shared & (new | other)
            rows = [(-1 - int(ids[0] % _LAST_ID), owner[told], value[told])] if told.any() else []
            value, owner = value[new], owner[new]
            group = (mix(value) % np.uint64(groups)).astype(np.int64)
            order = np.lexsort((owner, group))  # equal ids in a row take little space
            value, owner, group = value[order], owner[order], group[order]
            cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            rows += [(int(group[a]), owner[a:b], value[a:b])
                     for a, b in zip(cuts, np.append(cuts[1:], len(group)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1].tobytes() for r in rows], pa.binary()),
                 pa.array([r[2].tobytes() for r in rows], pa.binary())], names)

    return announce


def _answer(last: bool):
    """Tell documents which windows others have too; on the last level, earlier ones."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        owner = np.frombuffer(b"".join(rows["ids"]), np.int64)
        value = np.frombuffer(b"".join(rows["hashes"]), np.int64)
        if rows["hash_group"].iat[0] >= 0:
            order = np.lexsort((owner, value))
            value, owner = value[order], owner[order]
            new = np.append(True, value[1:] != value[:-1])
            run = np.cumsum(new) - 1
            later = owner != owner[new][run]
            told = later if last else (np.bincount(run, later) > 0)[run]
            value, owner = value[told], owner[told]
        return pd.DataFrame({"owner": owner, "hash": value})

    return answer


def _remover(words: int, size: int):
    """Cut the words that told windows cover."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in _parts(batches, size):
            at = part.starts(words)
            at = at[part.told(_windows(part.words, words), at, batch["answers"])]
            depth = np.zeros(len(part.words) + 1, np.int32)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + words, -1)
            keep = np.cumsum(depth)[:-1] == 0
            total = np.diff(part.first)
            left = np.diff(np.append(0, np.cumsum(keep))[part.first])
            data, bounds = text_bytes(batch["text"])
            kept = []
            for k in range(len(batch)):
                own = data[bounds[k]:bounds[k + 1]].tobytes().split()
                if left[k] < total[k]:
                    own = [own[i] for i in np.flatnonzero(keep[part.first[k]:part.first[k + 1]])]
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(total), pa.array(total - left), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

    return remove


def remove_repeated_passages(docs: DataFrame, words: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Cut every passage of ``words`` or more words that a document with a smaller id has too.

    Words lie between ASCII white space and are compared exactly.  Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``,
    the words left, joined by one space.  All passages are judged on the texts
    as they came, so the order of removal doesn't matter.

    Null and empty texts have no words; texts of fewer than ``words`` words
    stay whole.  Rows with equal ids never remove each other's words.  Null ids
    come after all others (ids must be below 2^63 - 1).  An empty table gives no
    rows; other columns of ``docs`` are ignored.  Windows are compared by 64-bit
    hashes, so among ten trillion of them about one in a million is taken for another.
    """
    spark = docs.sparkSession
    lengths = window_lengths(words)
    groups = GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
                        text_of(text_col).alias("text"))
    source = texts
    for level in range(len(lengths)):
        last = level == len(lengths) - 1
        sent = source.mapInArrow(_announcer(lengths, level, groups, PART),
                                 "hash_group long, ids binary, hashes binary")
        answers = sent.groupBy("hash_group").applyInPandas(_answer(last), "owner long, hash long")
        answers = answers.groupBy("owner").agg(F.collect_list("hash").alias("answers"))
        source = texts.join(answers, texts["id"] == answers["owner"], "left" if last else "inner") \
            .select("id", "text", "answers")
    cut = source.mapInArrow(_remover(words, PART), "id long, n_words long, n_removed long, kept_text string")
    return cut.select(F.when(F.col("id") < _LAST_ID, F.col("id")).alias("doc_id"),
                      "n_words", "n_removed", "kept_text")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without repeated passages of 13 words, as a digest of what is left."""
    return remove_repeated_passages(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
