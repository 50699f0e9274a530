"""Link near-identical embeddings with NN-descent.

A neighbour graph is started by sorting the vectors along several random sign
codes, where similar vectors stand close together, and comparing each with those
around it.  Rounds of NN-descent then compare the neighbours of each vector with
one another, since a neighbour's neighbour is likely a neighbour too, until few
new links turn up.  Lists keep a vector's nearest neighbours within ``REACH``
times the angle of a link; farther ones cannot lead to one.

In a dense cluster every place in such a list is taken by a link, so the list is
too short to count them, and to hold links to a cluster next to it.  Wherever
vectors are compared, links that join all linked ones are therefore kept beside
the lists, and at the end lists are enlarged to all linked vectors of the same
component, compared in blocks.  An audit compares a sample
of vectors with all others; while too large a share of a vector's links is missing
on average, the search goes on along new codes.  Every linked vector counts alike
there, so large clusters and copies do not hide pairs that were missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.llm.components import connected_components
from linkflow.llm.corpus import broadcast_if_small, durable, read_corpus

#: Sign codes per search, and bits per code.
CODES, BITS = 6, 24
#: Rows compared together along a code.
WINDOW = 512
#: Neighbours per list, and how far they may lie, in angles of a link.
NEIGHBOURS, REACH = 10, 2.5
#: Members of one neighbourhood or component that are compared in one task.
BLOCK = 1024
#: Rounds end when a round adds less than this share of links.
LEAST_GAIN = 0.01
#: Vectors that the audit compares with all others, and the mean share of a vector's links to be found.
AUDITED, RECALL = 1000, 0.98
#: How far above the threshold the audit looks, so that rounding cannot make a link look missed.
ROUNDING = 1e-9


#: Columns of compared vectors.
LINKS = "a long, b long, cosine double, joins boolean"


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit rows in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``linked`` rows that join all rows which links join, one fewer than these."""
    reached_from = np.full(len(linked), -1)
    unseen = linked.any(axis=1)
    for first in np.flatnonzero(unseen):
        if unseen[first]:
            unseen[first] = False
            waiting = [first]
            while waiting:
                row = waiting.pop()
                new = np.flatnonzero(linked[row] & unseen)
                unseen[new] = False
                reached_from[new] = row
                waiting.extend(new)
    rows = np.flatnonzero(reached_from >= 0)
    return rows, reached_from[rows]


def _compared(keys: np.ndarray, unit: np.ndarray, least: float, threshold: float) -> pd.DataFrame:
    """The nearest ``NEIGHBOURS`` of every row with a cosine of ``least``, and the
    links, marked ``joins``, that join all linked rows."""
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    k = min(NEIGHBOURS, len(keys))
    best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    value = np.take_along_axis(cosine, best, axis=1)
    row, place = np.nonzero(value >= least)
    a, b = _spanning(cosine >= threshold)
    return pd.DataFrame({
        "a": keys[np.append(row, a)], "b": keys[np.append(best[row, place], b)],
        "cosine": np.append(value[row, place], cosine[a, b]), "joins": np.arange(len(row) + len(a)) >= len(row)})


def _along_codes(classes: DataFrame, least: float, threshold: float, seed: int) -> DataFrame:
    """Neighbours found by sorting the vectors along ``CODES`` random sign codes."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                planes = np.random.default_rng([seed, size]).standard_normal((size, CODES * BITS))
                signs = (_matrix(part["vector"]) @ planes > 0).reshape(-1, CODES, BITS)
                codes = signs @ (1 << np.arange(BITS - 1, -1, -1))
                yield part[["key"]].assign(codes=list(codes))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            rows = pd.concat([carried, batch]) if carried is not None else batch
            for at in range(0, max(len(rows) - WINDOW // 2, 1), WINDOW // 2):
                for _, part in rows.iloc[at:at + WINDOW].groupby(["turn", "label", "size"]):
                    if len(part) > 1:
                        yield _compared(part["key"].to_numpy(), _matrix(part["vector"]), least, threshold)
            carried = rows.iloc[-(WINDOW // 2):]

    codes = classes.select("key", "size", "vector").mapInPandas(encode, "key long, codes array<long>")
    order = ("turn", "label", "size", "code", "key")
    placed = classes.select("key", "label", "size", "vector").join(codes, "key").select(
        "key", "label", "size", "vector", F.posexplode("codes").alias("turn", "code"))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        compare, LINKS)


def _lists(links: DataFrame) -> DataFrame:
    """The nearest ``NEIGHBOURS`` of every vector among ``links``, marked ``near``, and all that join."""
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return links.groupBy("a", "b").agg(
        F.max("cosine").alias("cosine"), F.max("joins").alias("joins"),
    ).withColumn("near", F.row_number().over(nearest) <= NEIGHBOURS).filter("near or joins")


def _blocks(members: DataFrame, group: str) -> DataFrame:
    """``members (group, key)`` with the pairs of blocks, ``left`` and ``right``, each goes to."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return members.join(sizes, group).withColumn("block", block).withColumn("other", other).select(
        group, "key", "block", F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"))


def _descend(lists: DataFrame, classes: DataFrame, least: float, threshold: float) -> DataFrame:
    """One round: compare the neighbours of each vector, in both directions, with one another."""

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return _compared(cell["key"].to_numpy(), _matrix(cell["vector"]), least, threshold)

    near = lists.filter("near")
    around = near.select(F.col("a").alias("centre"), F.col("b").alias("key")).unionByName(
        near.select(F.col("b").alias("centre"), F.col("a").alias("key"))).distinct()
    cells = classes.select("key", "vector").join(
        broadcast_if_small(durable(_blocks(around, "centre"))), "key")
    found = cells.groupBy("centre", "left", "right").applyInPandas(
        compare, LINKS)
    return durable(_lists(lists.drop("near").unionByName(found)))


def _counted(threshold: float):
    """Count the links between two blocks of a component: to rows, and to different vectors."""

    def count(cell: pd.DataFrame) -> pd.DataFrame:
        unit = _matrix(cell["vector"])
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if cell["left"].iat[0] != cell["right"].iat[0]:
            block = cell["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        return pd.DataFrame({"key": cell["key"], "links": linked @ cell["copies"].to_numpy(),
                             "others": linked.sum(axis=1)})

    return count


def _audit(classes: DataFrame, threshold: float) -> pd.Series:
    """How many different vectors each of a bounded sample is linked to, by key, if any."""
    sample = classes.orderBy(F.xxhash64("key"), "key").limit(AUDITED).toPandas()
    queries = {k: (q["key"].to_numpy(), _matrix(q["vector"])) for k, q in sample.groupby(["label", "size"])}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, part in batch.groupby(["label", "size"]):
                if group in queries:
                    keys, unit = queries[group]
                    linked = unit @ _matrix(part["vector"]).T >= threshold + ROUNDING
                    linked &= keys[:, None] != part["key"].to_numpy()
                    others = linked.sum(axis=1)
                    yield pd.DataFrame({"key": keys, "others": others})[others > 0]

    return classes.mapInPandas(compare, "key long, others long").groupBy("key").agg(
        F.sum("others").alias("others")).toPandas().set_index("key")["others"]


def _recall(truth: pd.Series, counts: DataFrame) -> float:
    """The mean share of its links that ``counts`` has for each vector of ``truth``."""
    if truth.empty:
        return 1.0
    sampled = counts.sparkSession.createDataFrame([(int(k),) for k in truth.index], "key long")
    found = counts.join(F.broadcast(sampled), "key").select("key", "others").toPandas()
    found = found.set_index("key")["others"].reindex(truth.index, fill_value=0)
    return float((found / truth).clip(upper=1).mean())


def similar_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link ``vectors (vec_id, embedding, label)`` with a cosine of ``threshold`` or more.

    Only vectors of the same label and length are compared.  Returns one row per
    input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable by links, its own
    included) and ``kept``, true for the vector that gave it.

    A null label, and an embedding that is null, empty, zero or holds null or
    non-finite numbers, links with nothing.  Equal vectors are compared once and
    count as links of each other, repeated rows too.  Null ids take part; they
    name a component only if it has no other.  An empty table gives no rows;
    other columns are ignored.
    """
    least = math.cos(min(math.acos(threshold) * REACH, math.pi))
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists(numbers, lambda x: x != 0)
    rows = durable(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.when(usable, numbers).alias("vector"),
    ).withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))))
    classes = durable(rows.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("size", F.size("vector")))

    truth = _audit(classes, threshold)
    linked = F.col("cosine") >= threshold
    lists, joined, seed = None, None, 0
    while True:
        found = _along_codes(classes, least, threshold, seed)
        lists = durable(_lists(found if lists is None else lists.unionByName(found)))
        links = lists.filter(linked & F.col("near")).count()
        while links:
            lists = _descend(lists, classes, least, threshold)
            before, links = links, lists.filter(linked & F.col("near")).count()
            if links <= before * (1 + LEAST_GAIN):
                break
        pairs = lists.filter(linked).select("a", "b")
        if joined is not None:
            pairs = pairs.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b")))
        joined = durable(connected_components(pairs))
        cells = durable(_blocks(joined.withColumnRenamed("node", "key"), "component"))
        counts = durable(
            classes.select("key", "copies", "vector").join(broadcast_if_small(cells), "key")
            .groupBy("component", "left", "right")
            .applyInPandas(_counted(threshold), "key long, links long, others long")
            .groupBy("key").agg(F.sum("links").alias("links"), F.sum("others").alias("others")))
        if _recall(truth, counts) >= RECALL:
            break
        # What joined vectors so far is now held by their components.
        lists = lists.filter("near").select("a", "b", "cosine", F.lit(False).alias("joins"))
        seed += 1

    named = classes.select("key", "first_id", "copies").join(
        joined.withColumnRenamed("node", "key"), "key", "left")
    heads = named.filter("component is not null").groupBy("component").agg(
        F.min("first_id").alias("head_id"))
    named = durable(named.join(heads, "component", "left").join(counts, "key", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("head_id", "first_id").alias("head_id")))
    component = F.coalesce("head_id", "vec_id")
    return rows.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of all stored ``embeddings``."""
    return similar_vectors(read_corpus(spark, data_dir, "embeddings"))
