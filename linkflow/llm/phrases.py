"""Mine phrases whose words occur together, from suffix subtrees of bounded size.

All suffixes of a corpus, cut after a few words, form one tree; its nodes are
the phrases, and a node's leaves add up to its count.  The tree is partitioned
vertically: a word that starts more suffixes than the budget allows is replaced
by its two-word prefixes, those over the budget by three-word ones, and so on.
The prefixes are then dealt to groups.  Tasks send each group the suffixes that
begin with its prefixes, equal ones once with their number, and every group
builds its subtree on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.llm.corpus import durable, read_corpus, text_of
from linkflow.llm.grams import alphabet, mix, text_bytes, words_of

#: Suffixes that a group's subtree is built from, about.
BUDGET = 1_000_000
#: Bytes of text that a task looks at together.
PART = 1 << 23

#: White space between words, and what ends a piece: punctuation and line ends.
SPACES, ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
LETTERS = alphabet(SPACES + ENDS)
_ENDS = np.isin(np.arange(256), list(ENDS))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _holds(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _root(lang: str) -> np.uint64:
    """The key of a language's empty phrase."""
    return words_of(*text_bytes(pa.array([lang])), alphabet([], False))[0][0] if lang else np.uint64(1)


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word."""
    return mix(keys * _ODD + words)


class _Part:
    """The words of some documents in one language, and the suffix from each of them on."""

    def __init__(self, lang: str, texts: pa.Array, depth: int):
        self.lang, self.depth = lang, depth
        self.data, self.bounds = text_bytes(texts)
        self.words, self.starts, first = words_of(self.data, self.bounds, LETTERS)
        lo = self.bounds[0]
        piece = np.searchsorted(np.flatnonzero(_ENDS[self.data[lo:self.bounds[-1]]]) + lo, self.starts)
        new = np.append(True, piece[1:] != piece[:-1])[:len(self.words)]
        new[first[:-1][first[:-1] < len(new)]] = True
        begins = np.append(np.flatnonzero(new), len(new))
        self.left = np.repeat(begins[1:], np.diff(begins)) - np.arange(len(new))

    def word(self, at: np.ndarray, k: int) -> np.ndarray:
        """The word ``k`` after those ``at`` some places, 0 beyond the end of the piece."""
        return np.where(self.left[at] > k, self.words[np.minimum(at + k, len(self.words) - 1)], np.uint64(0))

    def prefixes(self, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Key and length of each suffix's shortest prefix that isn't ``split``."""
        at = np.arange(len(self.words))
        keys = _longer(np.full(len(at), _root(self.lang)), self.words)
        length = np.ones(len(at), np.int8)
        for k in range(1, self.depth):
            at = at[_holds(split, keys[at])]
            keys[at], length[at] = _longer(keys[at], self.word(at, k)), k + 1
        return keys, length

    def spelled(self, at: np.ndarray) -> list[str]:
        """The words ``at`` some places as text."""
        lo = self.bounds[0]
        gaps = np.append(np.flatnonzero(LETTERS.gap[self.data[lo:self.bounds[-1]]]) + lo, self.bounds[-1])
        starts = self.starts[at]
        ends = np.minimum(gaps[np.searchsorted(gaps, starts)],
                          self.bounds[np.searchsorted(self.bounds, starts, "right")])
        text = self.data[lo:self.bounds[-1]].tobytes()
        return [text[a:b].lower().decode() for a, b in zip((starts - lo).tolist(), (ends - lo).tolist())]


def _parts(batches: Iterator[pa.RecordBatch], depth: int, size: int) -> Iterator[_Part]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            _, bounds = text_bytes(texts)
            at = 0
            while at < len(texts):
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
                part = _Part(lang, texts.slice(at, end - at), depth)
                if len(part.words):
                    yield part
                at = end


def _counter(depth: int, size: int, split: np.ndarray, length: int, groups: int):
    """Count the prefixes of ``length`` words whose shorter ones are all split."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, depth, size):
            keys, lengths = part.prefixes(split)
            keys, counts = np.unique(keys[lengths == length], return_counts=True)
            if not len(keys):
                continue
            group = (mix(keys) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            keys, counts, group = keys[order], counts[order], group[order]
            cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
            pairs = list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[cuts[:-1]]), pa.array([part.lang] * len(pairs)),
                 pa.array([keys[a:b].tobytes() for a, b in pairs], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in pairs], pa.binary())],
                ["part", "lang", "keys", "counts"])

    return count


def _over(budget: int):
    """Prefixes beyond the budget, and each language's number of words (with key 0)."""

    def over(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("keys", "counts"))
        keys, own = np.unique(keys, return_inverse=True)
        total = np.bincount(own, counts)
        words = rows["counts"].map(lambda c: int(np.frombuffer(c, np.int64).sum())).groupby(rows["lang"]).sum()
        large = total > budget
        return pd.DataFrame({"lang": [*words.index, *[""] * int(large.sum())],
                             "key": np.append(np.zeros(len(words), np.int64), keys[large]),
                             "n": np.append(words.to_numpy(), total[large]).astype(np.int64)})

    return over


def _sender(depth: int, size: int, split: np.ndarray, groups: int):
    """Send every group the suffixes that start with its prefixes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, depth, size):
            every = np.arange(len(part.words))
            whole = part.words
            for k in range(1, depth):
                whole = _longer(whole, part.word(every, k))
            _, at, counts = np.unique(whole, return_index=True, return_counts=True)
            group = (mix(part.prefixes(split)[0][at]) % np.uint64(groups)).astype(np.int64)
            known, shown, code = np.unique(part.words, return_index=True, return_inverse=True)
            code = code.astype(np.uint32)
            order = np.lexsort((code[at], group))
            at, counts, group = at[order], counts[order].astype(np.uint32), group[order]
            # Number 0 stands for the end of a piece.
            codes = np.stack([np.where(part.left[at] > k, code[np.minimum(at + k, len(code) - 1)] + np.uint32(1), np.uint32(0))
                              for k in range(depth)])
            names = np.array(part.spelled(shown), object)
            cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
            for a, b in zip(cuts[:-1], cuts[1:]):
                used = np.zeros(len(known) + 1, bool)
                used[codes[:, a:b]] = used[0] = True
                own = (np.cumsum(used) - 1).astype(np.uint32)[codes[:, a:b]]
                heads = np.unique(codes[0, a:b]).astype(np.int64) - 1
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in (
                    (int(group[a]), pa.int64()), (part.lang, pa.string()),
                    (np.append(np.uint64(0), known[used[1:]]).tobytes(), pa.binary()),
                    (own.tobytes(), pa.binary()), (counts[a:b].tobytes(), pa.binary()),
                    (names[heads].tolist(), pa.list_(pa.string())))],
                    ["part", "lang", "words", "suffixes", "counts", "heads"])

    return send


def _grower(depth: int, split: np.ndarray, least: int):
    """Build a group's subtree from the top, and report the nodes with ``least`` leaves.

    Split prefixes lie in several groups, so their nodes are reported with any count.
    """

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for lang, own in rows.groupby("lang"):
            suffixes, names = [], {}
            for words, codes, heads in zip(own["words"], own["suffixes"], own["heads"]):
                words, codes = np.frombuffer(words, np.uint64), np.frombuffer(codes, np.uint32).reshape(depth, -1)
                suffixes.append(words[codes])
                names.update(zip(words[np.unique(codes[0])].tolist(), heads))
            words = np.concatenate(suffixes, axis=1)
            counts = np.frombuffer(b"".join(own["counts"]), np.uint32)
            keys = np.full(len(counts), _root(lang))
            for k in range(depth):
                inside = words[k] != 0
                words, counts = words[:, inside], counts[inside]
                keys = _longer(keys[inside], words[k])
                nodes, first, node = np.unique(keys, return_index=True, return_inverse=True)
                total = np.bincount(node, counts, len(nodes)).astype(np.int64)
                keep = (total >= least) | _holds(split, nodes)
                phrases = words[:k + 1, first[keep]].T
                found.append(pd.DataFrame({
                    "lang": lang, "phrase": list(phrases.view(np.int64)), "n": total[keep],
                    "word": [names[w] for w in phrases[:, 0].tolist()] if k == 0 else None}))
                inside = keep[node]
                words, counts, keys = words[:, inside], counts[inside], keys[inside]
        return pd.concat(found)

    return grow


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text_col: str = "text",
                     lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language.

    Returns the phrases (``lang, phrase, n, word``: the hashes of the words, the
    number of occurrences, and the text where it is a single word) and the
    number of words of each language (``lang, n``).
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        text_of(text_col).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split, sizes = np.empty(0, np.uint64), None
    for length in range(1, longest):
        counted = durable(
            texts.mapInArrow(_counter(longest, PART, split, length, partitions),
                             "part long, lang string, keys binary, counts binary")
            .groupBy("part").applyInPandas(_over(BUDGET), "lang string, key long, n long"))
        if sizes is None:
            sizes = counted.filter("key = 0").groupBy("lang").agg(F.sum("n").alias("n"))
        # At most one prefix for every BUDGET words.
        large = [r["key"] for r in counted.filter("key <> 0").select("key").collect()]
        if not large:
            break
        split = np.union1d(split, np.array(large, np.int64).view(np.uint64))
    n_words = sizes.agg(F.sum("n")).first()[0] or 0
    groups = max(partitions, 2 * n_words // BUDGET)
    nodes = texts.mapInArrow(
        _sender(longest, PART, split, groups),
        "part long, lang string, words binary, suffixes binary, counts binary, heads array<string>"
    ).groupBy("part").applyInPandas(
        _grower(longest, split, least), "lang string, phrase array<long>, n long, word string")
    phrases = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("word").alias("word"))
    return durable(phrases.filter(F.col("n") >= least)), sizes


def _exact(number: str | int) -> Column:
    """A count as a decimal, so that products may pass 64 bits."""
    return (F.col(number) if isinstance(number, str) else F.lit(number)).cast("decimal(19,0)")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases whose parts seldom occur without each other.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two where
    that speaks least for it: the score is 2,000,000 ``a`` / (``l`` + ``r``), rounded
    down, with the counts of both parts.  Phrases that mostly (80 %) occur within a
    longer one are left out.  Returns ``lang, rank, phrase, a, l, r, n, score``,
    where ``n`` is the number of words in the language.

    Words lie between spaces, tabs, punctuation (``.,;:!?``) and line ends; A-Z
    count as a-z, and no phrase goes beyond punctuation or a line end.  A null
    language is ``und``; null and empty texts have no words.  Repeated rows count
    each time.  An empty table gives no rows; other columns are ignored.
    """
    phrases, sizes = frequent_phrases(docs, longest, least, text_col, lang_col)
    words = F.size("phrase")
    whole = phrases.filter(words > 1).select("lang", "phrase", F.col("n").alias("a"))
    part = lambda start, length: F.slice("phrase", start, length)

    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), words - 1))).withColumns(
        {"head": part(F.lit(1), F.col("k")), "tail": part(F.col("k") + 1, words - F.col("k"))})
    count_of = lambda key, name: phrases.select("lang", F.col("phrase").alias(key), F.col("n").alias(name))
    cuts = cuts.join(count_of("head", "l"), ["lang", "head"]).join(count_of("tail", "r"), ["lang", "tail"])
    cuts = cuts.withColumns({"double": 2_000_000 * _exact("a"), "parts": _exact("l") + _exact("r")})
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("double div parts").alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), words - 1), lambda length: F.transform(
        F.sequence(F.lit(1), words - length + 1), lambda start: part(start, length))))
    within = whole.filter(words > 2).select("lang", F.explode(inner).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(within, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * _exact("longer") < 80 * _exact("a")))

    spelled = phrases.filter(words == 1).select("lang", F.col("phrase")[0].alias("hash"), "word")
    named = own.select("lang", "phrase", F.posexplode("phrase").alias("place", "hash")) \
        .join(spelled, ["lang", "hash"]).groupBy("lang", "phrase") \
        .agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    rows = own.join(named, ["lang", "phrase"]).select(
        "lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    def best(rows: DataFrame, *keys) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)

    # First within a share of the phrases, so that a language's phrases don't all meet in one task.
    return best(best(rows, "lang", F.pmod(F.xxhash64("phrase"), F.lit(64))), "lang").join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language in ``documents``."""
    found = collocations(read_corpus(spark, data_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
