"""Encode texts as SentencePiece ids and back, one Viterbi search per distinct word.

A text is cut into marked words, runs of spaces with the letters after them;
no piece of the vocabulary crosses such a cut.  The distinct words of a batch
are sorted, which lays them out as a depth-first walk through their trie: each
word shares a prefix with the one before, and the forward scores of that prefix
are kept on a stack and not computed again.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.corpus import read_corpus, text_of

MARK = "▁"
#: Score of one byte of a character that no piece holds: below any piece's.
BYTE_SCORE = -25.0
#: Characters encoded together, and distinct words remembered between batches.
CHUNK, REMEMBERED = 1 << 21, 1_000_000

#: A run of spaces with what follows it, a line end, or a literal mark character.
WORD = re.compile(f" +[^ \n{MARK}]*|[^ \n{MARK}]+|\n|{MARK}")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a SentencePiece model, and each id's bytes.

    ``scores`` also holds, with None, every string that only ends a piece, so a
    search backwards from the end of a piece knows when to stop.
    """

    ids: dict[str, int]
    scores: dict[str, float | None]
    byte_ids: list[int]
    spelled: list[bytes]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a model file, by default the one in the folder ``TOKENIZER_DIR`` names.

    The file lists merged pieces by rank, not by probability; a piece's score is
    the logarithm of its Zipf frequency, one over its rank.  A model with a piece
    that goes on past a space or line end is refused.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, scores, byte_ids, spelled = {}, {}, [0] * 256, []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            byte_ids[int(piece[3:5], 16)] = k
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            spelled.append(b"")
        else:
            piece = piece.replace(MARK, " ")
            if " " in piece.lstrip(" ") or "\n" in piece:
                raise ValueError(f"piece {piece!r} crosses a word boundary")
            ids[piece], scores[piece] = k, -math.log(k + 1)
            spelled.append(piece.encode())
    for piece in ids:
        for k in range(1, len(piece)):
            scores.setdefault(piece[k:], None)
    return Vocabulary(ids, scores, byte_ids, spelled)


def segment_sorted(words: list[str], vocabulary: Vocabulary) -> Iterator[list[int]]:
    """Ids of the best-scoring pieces of every word; ``words`` are sorted.

    ``best[j]`` and ``back[j]`` hold the score of the first ``j`` characters and
    where their last piece begins; both stay for the prefix that two words share.
    Of equal scores the longer last piece wins.
    """
    scores, ids = vocabulary.scores, vocabulary.ids
    best, back, previous = [0.0], [0], ""
    for word in words:
        shared = 0
        for a, b in zip(previous, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], back[shared + 1:]
        for j in range(shared + 1, len(word) + 1):
            i = begin = j - 1
            top = -math.inf
            if scores.get(word[i]) is None:
                top = best[i] + BYTE_SCORE * len(word[i].encode())
            while i >= 0 and (part := word[i:j]) in scores:
                score = scores[part]
                if score is not None and best[i] + score >= top:
                    top, begin = best[i] + score, i
                i -= 1
            best.append(top)
            back.append(begin)
        out, j = [], len(word)
        while j:
            i = back[j]
            piece = word[i:j]
            if piece in ids:
                out.append(ids[piece])
            else:
                out.extend(vocabulary.byte_ids[b] for b in reversed(piece.encode()))
            j = i
        out.reverse()
        previous = word
        yield out


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` at ``start``, one after the other."""
    before = np.cumsum(length) - length
    return values[np.repeat(start - before, length) + np.arange(int(length.sum()))]


class Encoder:
    """Encodes and decodes batches, remembering the words it has segmented."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._letters = np.frombuffer(b"".join(vocabulary.spelled), np.uint8)
        self._sizes = np.array([len(s) for s in vocabulary.spelled], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = array("i"), array("q", [0])

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and their number per word."""
        if len(self._known) > REMEMBERED:
            self._forget()
        new = sorted(set(words).difference(self._known))
        for word, ids in zip(new, segment_sorted(new, self.vocabulary)):
            self._known[word] = len(self._known)
            self._ids.extend(ids)
            self._ends.append(len(self._ids))
        place = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        ends = np.array(self._ends)
        length = ends[place + 1] - ends[place]
        return _gather(np.array(self._ids), ends[place], length), length

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and their number per text.

        As in the model's own encoder a text starts with an added space.
        """
        ids, counts = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        words, owners, size = [], [], 0

        def flush() -> None:
            found, length = self._words(words)
            ids.append(found)
            per_text = np.add.reduceat(length, np.cumsum([0] + [n for _, n in owners[:-1]]))
            np.add.at(counts, [k for k, _ in owners], per_text)

        for k, text in enumerate(texts):
            text = f" {text}" if text else ""
            at = 0
            while at < len(text):
                end = text.find(" ", at + CHUNK)  # long texts in parts, cut before a word
                while end > 0 and text[end - 1] == " ":
                    end = text.find(" ", end + 1)
                end = end if end > 0 else len(text)
                part = WORD.findall(text, at, end)
                words += part
                owners.append((k, len(part)))
                size += end - at
                at = end
                if size >= CHUNK:
                    flush()
                    words, owners, size = [], [], 0
        if words:
            flush()
        return np.concatenate(ids).astype(np.int32), counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """UTF-8 bytes of every text, given as :meth:`encode` returns them."""
        out, at = [], 0
        for n in counts:
            own = ids[at:at + n]
            out.append(_gather(self._letters, self._starts[own], self._sizes[own]).tobytes()[1:])
            at += n
        return out


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Replace the text of ``docs`` by ``ids``, ``n_tokens`` and ``exact``.

    ``exact`` tells whether decoding the ids gives the text back, byte for byte.
    Null and empty texts have no ids; characters outside the vocabulary become
    their bytes; repeated rows are kept; columns of ``docs`` that are already
    called like a new one are replaced.
    """
    new = ("ids", "n_tokens", "exact")
    rest = [f for f in docs.schema.fields if f.name not in (text_col, *new)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = batch.column(len(rest)).to_pylist()
                ids, counts = encoder.encode(texts)
                exact = [a == b.encode() for a, b in zip(encoder.decode(ids, counts), texts)]
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(rest)], pa.ListArray.from_arrays(offsets, pa.array(ids)),
                     pa.array(counts), pa.array(exact)], [*(f.name for f in rest), *new])

    shape = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest),
                       "ids array<int>, n_tokens long, exact boolean"])
    return docs.select(*(F.col(f"`{f.name}`") for f in rest), text_of(text_col).alias("_text")
                       ).mapInArrow(encode, shape)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Replace the ids of ``encoded`` by ``text``; null ids give an empty text.

    Bytes that are no valid UTF-8, as after a cut in the middle of a character,
    become replacement characters.
    """
    rest = [f for f in encoded.schema.fields if f.name not in (ids_col, "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                lists = [np.array(x or [], np.int64) for x in batch.column(len(rest)).to_pylist()]
                texts = encoder.decode(np.concatenate(lists), np.array([len(x) for x in lists]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(rest)],
                     pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
                    [*(f.name for f in rest), "text"])

    shape = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "text string"])
    return encoded.select(*(F.col(f"`{f.name}`") for f in rest), F.col(ids_col)).mapInArrow(decode, shape)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, load_vocabulary())
