"""Find passages of benchmark items in documents, by SimHash of item-sized windows.

A document is read as overlapping word shingles.  Wherever one of them also
stands in an item, the window that would hold the whole item at that place is
taken: a window without a common shingle cannot be similar.  Each window gets a
64-bit SimHash.  Items are indexed by five blocks of theirs, together with all
block values up to three bits away; a fingerprint within nineteen bits differs
in at most three bits in one of the blocks, so no such pair is missed.
Fewer than one in a thousand passages of similarity 0.8 lie farther away.
The weighted overlap of the shingle sets then decides.

Everything is built-in DataFrame functions.  A shingle is one long: a hash with
its weight, the letters of its words, in the lowest bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.corpus import broadcast_if_small, durable, read_corpus, text_of

#: Words per shingle.
WORDS = 5
#: Blocks of a fingerprint, and how far a block may differ for fingerprints within ``RADIUS``.
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 5, 13, 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Item shingles that are broadcast at a time; a larger benchmark takes several passes.
ANCHORS = 1_000_000

NEAR_BLOCKS = [m for m in range(1 << BLOCK_BITS) if m.bit_count() <= BLOCK_RADIUS]


def _with_shingles(table: DataFrame, text: Column) -> DataFrame:
    """Add ``shingles``, the word shingles of a text in order; none below ``WORDS`` words."""
    words = F.filter(F.split(F.lower(text), r"[\x09-\x0D\x20]+"), lambda w: w != "")
    # A word is a hash with its length in the lowest byte.
    coded = F.transform(words, lambda w: F.shiftleft(F.xxhash64(w), 8).bitwiseOR(
        F.least(F.length(w), F.lit(255)).cast("long")))
    at = lambda i: [F.get(F.col("_coded"), i + k) for k in range(WORDS)]
    weight = lambda i: sum((w.bitwiseAND(F.lit(255)) for w in at(i)), F.lit(0))
    shingles = F.when(
        F.size("_coded") >= WORDS,
        F.transform(F.sequence(F.lit(0), F.size("_coded") - WORDS),
                    lambda i: F.shiftleft(F.xxhash64(*at(i)), 12).bitwiseOR(weight(i))),
    ).otherwise(F.array().cast("array<bigint>"))
    return table.withColumn("_coded", coded).withColumn("shingles", shingles).drop("_coded")


def _fingerprint(shingles: str) -> Column:
    """Weighted SimHash: per bit, the side on which most weight lies."""
    return F.expr(f"""
        aggregate(
          transform(array(transform({shingles}, s -> struct(xxhash64(s) AS hash, s & 4095 AS weight))),
                    hashed -> aggregate(sequence(0, 63), 0L, (bits, b) -> bits | IF(
                      aggregate(hashed, 0L, (total, s) ->
                        total + IF(getbit(s.hash, b) = 1, s.weight, -s.weight)) > 0,
                      shiftleft(1L, b), 0L))),
          0L, (a, b) -> a | b)""")


def _blocks(fingerprint: str) -> Column:
    return F.array(*(
        F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
        for k in range(BLOCKS)))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda a, s: a + s.bitwiseAND(F.lit(4095)))


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The item-sized windows of ``docs`` around every shingle shared with an item."""
    anchors = durable(items.select(
        F.size("shingles").alias("size"), F.posexplode("shingles").alias("place", "shingle"),
    ).distinct())
    passes = -(-anchors.count() // ANCHORS)
    # The outer form: the inner one would have the optimizer test for empty
    # arrays below, and build every array a second time for that.
    places = F.posexplode_outer("shingles").alias("at", "shingle")
    found = None
    for k in range(max(passes, 1)):
        part = anchors.filter(F.pmod(F.xxhash64("shingle"), F.lit(max(passes, 1))) == k)
        start = F.greatest(F.least(F.col("at") - F.col("place"), F.size("shingles") - F.col("size")),
                           F.lit(0))
        hits = (
            docs.select("doc_id", "text_key", "shingles", places)
            .join(F.broadcast(part), "shingle")
            .select("doc_id", "text_key", start.alias("start"),
                    F.slice("shingles", start + 1, F.col("size")).alias("window"))
        )
        found = hits if found is None else found.unionByName(hits)
    return found.distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Where ``docs`` hold a passage as similar as ``threshold`` to an item of ``benchmark``.

    ``benchmark`` has ``item_id`` and ``text``.  Returns one row per document
    and item: ``doc_id``, ``text_key`` (digest of the text), ``item_id``,
    ``start`` (first word of the most similar window) and ``similarity``, the
    weight of the common shingles as a share of the weight of all.

    Texts and items of fewer than five words, nulls included, match nothing.
    Repeated rows are reported once, and so are items that repeat under one id;
    null ids are reported as null.  Empty tables give no rows; other columns
    are ignored.
    """
    items = durable(_with_shingles(
        benchmark.select("item_id", text_of().alias("text")), F.col("text"),
    )).filter(F.size("shingles") > 0).select(
        "item_id", F.array_distinct("shingles").alias("set"), "shingles").distinct()
    items = durable(items.withColumn("item_print", _fingerprint("set")))
    text = text_of(text_col)
    read = _with_shingles(docs.select(
        F.col(id_col).alias("doc_id"), F.md5(text).alias("text_key"), text.alias("text")), F.col("text"))
    windows = durable(_windows(read, items).withColumn("window", F.array_distinct("window")))

    index = items.select("item_id", "item_print", F.posexplode(_blocks("item_print")).alias("block", "own"))
    index = index.select("item_id", "item_print", "block", F.explode(F.lit(NEAR_BLOCKS)).alias("flip"),
                         "own").select("item_id", "item_print", "block",
                                       F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
    contents = windows.select("window").distinct().withColumn("print", _fingerprint("window"))
    near = (
        contents.select("window", "print", F.posexplode(_blocks("print")).alias("block", "value"))
        .join(index.hint("merge"), ["block", "value"])  # it has 1,890 rows an item
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("window", "item_id", "item_print").distinct()
    )
    common = _weight(F.array_intersect("window", "set"))
    similar = durable(
        near.join(items.select("item_id", "item_print", "set"), ["item_id", "item_print"])
        .withColumn("similarity", common / (_weight(F.col("window")) + _weight(F.col("set")) - common))
        .filter(F.col("similarity") >= threshold)
        .select("window", "item_id", "similarity"))
    return windows.join(broadcast_if_small(similar), "window").groupBy("doc_id", "text_key", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    ).select("doc_id", "text_key", "item_id", (-F.col("best.before")).alias("start"), "best.similarity")


def without_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                          threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of ``benchmark``, with all columns."""
    found = find_contamination(docs, benchmark, text_col, text_col, threshold)
    tainted = durable(found.select(F.col("text_key").alias("tainted")).distinct())
    whole = docs.select(F.struct("*").alias("doc"), F.md5(text_of(text_col)).alias("text_key"))
    return whole.join(broadcast_if_small(tainted), F.col("text_key") == F.col("tainted"),
                      "left_anti").select("doc.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in ``documents``."""
    return find_contamination(
        read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"),
    ).drop("text_key")
