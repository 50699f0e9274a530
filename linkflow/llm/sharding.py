"""Cut a corpus into contiguous shards of near-equal size in bytes.

Documents are put into one global order.  Each range partition reports its
number of rows and bytes; the running sums of those totals give every
partition its place in the whole, so each document knows how many bytes lie
before it without any task seeing more than its own partition.  The byte line
is cut at equal distances, and a document belongs to the shard that holds its
middle byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.corpus import durable, read_corpus, text_of

ORDER = ("doc_id", "text_crc32", "size")


def balanced_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every row of ``docs`` to one of ``n_shards`` contiguous shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one for its
    separator), ``text_crc32``, ``shard`` and ``slot``, the document's position
    in its shard, counted from 0 without gaps.  Shard sizes differ by at most
    one document's size.

    A null text has no bytes; a null id sorts first; repeated rows each get a
    slot of their own; an empty table gives no rows; other columns of ``docs``
    are ignored, whatever their names.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text = text_of(text_col)
    sizes = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    ordered = durable(
        sizes.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
        .withColumn("part", F.spark_partition_id())
    )
    # One row per partition, however large the corpus.
    totals = sorted(
        ordered.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("b")).collect()
    )
    rows_before = dict(zip((t.part for t in totals), accumulate((t.n for t in totals), initial=0)))
    bytes_before = dict(zip((t.part for t in totals), accumulate((t.b for t in totals), initial=0)))
    total = sum(t.b for t in totals)
    cuts = np.array([total * k // n_shards for k in range(1, n_shards)], dtype=np.int64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = size = None
        for batch in batches:
            if batch.empty:
                continue
            if rows is None:
                part = int(batch["part"].iat[0])
                rows, size = rows_before[part], bytes_before[part]
            after = size + batch["size"].to_numpy().cumsum()
            middle = after - batch["size"].to_numpy() // 2 - 1
            batch["shard"] = np.searchsorted(cuts, middle, side="right").astype(np.int32)
            batch["slot"] = rows + np.arange(len(batch))
            rows, size = rows + len(batch), int(after[-1])
            yield batch.drop(columns="part")

    placed = ordered.mapInPandas(
        place, "doc_id long, size long, text_crc32 long, shard int, slot long"
    )
    counts = dict(placed.groupBy("shard").count().collect())
    first = list(accumulate((counts.get(k, 0) for k in range(n_shards)), initial=0))
    start = F.element_at(F.array(*map(F.lit, first)), F.col("shard") + 1)
    return placed.withColumn("slot", (F.col("slot") - start).cast("long"))


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Eight byte-balanced shards of ``documents``, for parallel training readers."""
    placed = balanced_shards(read_corpus(spark, data_dir, "documents"), n_shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
