"""Find all documents whose word n-gram sets overlap, by MinHash banding.

Equal texts are one class and take part once.  Each class gets a MinHash
signature, cut into bands; classes that agree in a whole band meet on that
band's hash, and classes connected by such meetings form a candidate group.
Inside a group every pair is verified on the full n-gram sets.  Large groups
are cut into blocks, and each pair of blocks is a task of its own, so a group
of any size is spread out; tasks report link counts per class, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.components import connected_components
from linkflow.llm.corpus import broadcast_if_small, durable, read_corpus, text_of
from linkflow.llm.grams import gram_hashes, gram_sets, mix

#: Most hash functions that a signature may take.
MAX_HASHES = 100
#: A block of a candidate group: at most so many classes and distinct n-grams on average.
BLOCK_CLASSES, BLOCK_GRAMS = 512, 1 << 21
#: n-grams compared at a time when a block is verified.
COLUMNS = 4096


def bands_for(threshold: float, recall: float) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with ``recall``.

    The most selective choice (most rows per band) within ``MAX_HASHES``.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, MAX_HASHES):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > MAX_HASHES:
            break
        best = (bands, rows)
    return best


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per document its n-gram count and the hash of each band."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factors, shifts = seeds[::2] | np.uint64(1), seeds[1::2]
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.binary()),
                        ("n_grams", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                grams, first = gram_hashes(batch["text"], n)
                counts = np.diff(first)
                filled = counts > 0
                hashes = np.zeros((len(batch), bands), np.uint64)
                if filled.any():
                    starts = first[:-1][filled]
                    for k in range(bands * rows):
                        low = np.minimum.reduceat(grams * factors[k] + shifts[k], starts)
                        hashes[filled, k // rows] = mix(hashes[filled, k // rows] + low)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(filled * bands)]), pa.int32()),
                    pa.array(hashes[filled].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_key"].cast(pa.binary()), pa.array(counts), lists],
                    schema=schema)

    return docs.mapInArrow(sign, "doc_id long, text_key binary, n_grams long, bands array<long>")


def _sets(texts: DataFrame, n: int) -> DataFrame:
    """Replace ``text`` by the sorted set of its hashed n-grams."""
    fields = [f for f in texts.schema.fields if f.name != "text"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                grams, first = gram_sets(batch["text"], n)
                lists = pa.ListArray.from_arrays(
                    pa.array(first, pa.int32()), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[f.name] for f in fields), lists], [*(f.name for f in fields), "grams"])

    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return texts.mapInArrow(convert, f"{shape}, grams array<long>")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    kept = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[kept]], owner[kept]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        present = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - low)), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present @ present.T
    return common


def _verifier(threshold: float):
    """Verify one pair of blocks: links per class, and the smallest class it reaches here."""

    def verify(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("text_key").sort_values("text_key", ignore_index=True)
        common = _overlaps([np.asarray(g, np.int64) for g in cell["grams"]])
        size = cell["grams"].map(len).to_numpy()
        linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-6
        np.fill_diagonal(linked, False)
        block, left, right = cell["block"].to_numpy(), cell["left"].iat[0], cell["right"].iat[0]
        if left != right:  # pairs inside a block belong to that block's own task
            linked &= block[:, None] != block[None, :]
        links = linked @ cell["copies"].to_numpy()
        label = np.arange(len(cell))
        while True:  # labels follow links until nothing changes
            reached = np.where(linked, label[None, :], len(cell)).min(axis=1)
            lower = np.minimum(label, reached)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        keep = linked.any(axis=1)
        keys = cell["text_key"].to_numpy()
        return pd.DataFrame({"text_key": keys[keep], "root": keys[label[keep]],
                             "links": links[keep].astype(np.int64)})

    return verify


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Link documents whose sets of word ``n``-grams have a Jaccard similarity of ``threshold``.

    Returns one row per input row: ``doc_id``, ``text_key`` (digest of the
    text), ``n_links`` (other rows linked directly, copies included),
    ``component_id``, the smallest ``doc_id`` reachable by links, its own
    included, and ``kept``, true for the document that gave it.  ``recall`` is the share of pairs exactly at the threshold that
    the bands are expected to bring together; more similar pairs are found more
    surely, and no pair below the threshold is linked.

    Texts of fewer than ``n`` words have one gram of all their words.  Null
    texts and texts without words link with nothing and are their own
    component.  Repeated rows count as copies of each other.  Null ids take
    part, but never give a component its id unless it has no other.  An empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    bands, rows = bands_for(threshold, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    texts = texts.withColumn("text_key", F.unhex(F.md5("text")))
    signed = durable(_signatures(texts, n, bands, rows))
    classes = durable(signed.filter("n_grams > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")))

    # A band's bucket is a star around its smallest class.
    places = classes.select("text_key", F.posexplode("bands").alias("band", "hash"))
    centres = places.groupBy("band", "hash").agg(
        F.min("text_key").alias("centre"), F.count("*").alias("n")).filter("n > 1").drop("n")
    meetings = places.join(centres, ["band", "hash"]).select(
        F.col("text_key").alias("a"), F.col("centre").alias("b"))
    groups = connected_components(meetings).select(
        F.col("node").alias("text_key"), F.col("component").alias("candidates"))
    members = groups.join(classes.drop("bands"), "text_key")
    blocks = members.groupBy("candidates").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_grams") / BLOCK_GRAMS)).alias("blocks"))
    members = durable(members.join(blocks, "candidates").withColumn(
        "block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int")))

    # One row of each class brings its text; n-gram sets then go to their block pairs.
    chosen = members.select(
        F.col("text_key").alias("key"), "first_id", "candidates", "copies", "block", "blocks")
    sets = _sets(texts.join(broadcast_if_small(chosen), (F.col("text_key") == F.col("key"))
                            & F.col("doc_id").eqNullSafe(F.col("first_id")))
                 .select("text_key", "candidates", "copies", "block", "blocks", "text"), n)
    other = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))
    cells = sets.withColumn("other", other).select(
        "text_key", "candidates", "copies", "block", "grams",
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    found = durable(cells.groupBy("candidates", "left", "right").applyInPandas(
        _verifier(threshold), "text_key binary, root binary, links long"))

    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    named = classes.select("text_key", "first_id", "copies").join(
        joined.withColumnRenamed("node", "text_key"), "text_key", "left")
    heads = named.filter("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_key")).alias("head"))
    # Durable, so that the last join is between plain shuffles and a class with
    # very many copies can be split over tasks.
    named = durable(named.join(heads, "component", "left").join(links, "text_key", "left").select(
        "text_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("first_id"))
        .otherwise(F.col("head.first_id")).alias("head_id"),
        F.coalesce("head.text_key", "text_key").alias("head_key")))
    alone = F.col("head_key").isNull()
    return signed.select("doc_id", "text_key").join(named, "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("head_id")).alias("component_id"),
        (alone | ((F.col("head_key") == F.col("text_key"))
                  & F.col("head_id").eqNullSafe(F.col("doc_id")))).alias("kept"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                **settings) -> DataFrame:
    """``docs`` with one document of every component of :func:`similar_documents`.

    The document with the smallest id stays, with all its columns; texts without
    words all stay.  Of rows that repeat both id and text one stays.
    """
    found = durable(similar_documents(docs, id_col, text_col, **settings))
    dropped = found.filter("not kept").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    key = F.unhex(F.md5(text_of(text_col)))
    whole = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id"), key.alias("key"))
    left = whole.join(broadcast_if_small(durable(dropped)), (F.col("key") == F.col("_key"))
                      & F.col("id").eqNullSafe(F.col("_id")), "left_anti")
    repeated = found.filter("kept and n_links > 0").groupBy("doc_id", "text_key").count()
    if not repeated.filter("count > 1").isEmpty():
        wordless = F.length(F.regexp_replace(text_of(f"doc.{text_col}"), r"[\x09-\x0D\x20]", "")) == 0
        left = left.filter(wordless).unionByName(
            left.filter(~wordless).dropDuplicates(["id", "key"]))
    return left.select("doc.*")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of all ``documents``."""
    return similar_documents(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "component_id", "n_links")
