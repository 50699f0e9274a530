"""Health and quality reports over the position topic log.

The log has the columns a topic source delivers.  ``(topic, partition,
offset)`` identifies a message; a re-read log segment repeats rows with the
same offset, and a producer retry repeats a payload at a new offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.codec import (
    DECODED_MESSAGES_SQL,
    decode_messages,
    decode_value,
    is_bad_message,
    payload_keys,
)
from linkflow.functions.columns import is_finite, is_moving
from linkflow.schema import POSITION_FIELDS

# Offsets per block in the blocked prefix maximum of ``late_messages``.
OFFSET_BLOCK = 1 << 16

# Valid simulation time range, in seconds: one simulated hour.
SIMULATION_START = 0.0
SIMULATION_END = 3600.0


def partition_offset_gaps(messages: DataFrame) -> DataFrame:
    """Per partition: offset range, rows, distinct offsets, repeats and gaps."""
    per_offset = messages.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    per_partition = per_offset.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count("offset").alias("distinct_offsets"),
    )
    return per_partition.select(
        "partition",
        "first_offset",
        "last_offset",
        "rows",
        "distinct_offsets",
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets"))
        .alias("missing_offsets"),
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payloads carried by two or more rows, with copy and offset counts.

    ``copies`` above ``distinct_offsets`` means a re-read segment;
    ``distinct_offsets`` above 1 means the producer sent it again.
    """
    per_offset = (
        messages.where(F.col("value").isNotNull())
        .groupBy("value", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("lo"),
            F.max("timestamp").alias("hi"),
        )
    )
    per_value = per_offset.groupBy("value").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("lo").alias("first_timestamp"),
        F.max("hi").alias("last_timestamp"),
    )
    return per_value.where(F.col("copies") >= 2)


def late_messages(messages: DataFrame, delay: float = 30.0,
                  block: int = OFFSET_BLOCK) -> DataFrame:
    """Rows whose time lies more than ``delay`` behind their partition's past.

    A row's lateness is the greatest finite ``t`` among rows of its partition
    with a lower offset, minus its own ``t``.  The running maximum is a
    blocked prefix scan: offsets are cut into blocks, each block's maximum is
    carried forward over the (few) blocks of its partition, and the scan
    inside a block stays within one block.  No partition is ever gathered
    into a single task.
    """
    rows = messages.select(
        "partition", "offset", decode_value("value").getField("t").alias("t")
    ).withColumn("block", F.floor(F.col("offset") / F.lit(block)))
    finite_t = F.when(is_finite("t"), F.col("t"))
    block_max = rows.groupBy("partition", "block").agg(F.max(finite_t).alias("block_max"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = block_max.select(
        "partition", "block", F.max("block_max").over(before).alias("carried")
    )
    inside = Window.partitionBy("partition", "block").orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    scanned = rows.withColumn("inside", F.max(finite_t).over(inside)).join(
        carried, ["partition", "block"]
    )
    prior = F.greatest("carried", "inside")
    lateness = F.when(is_finite("t"), prior - F.col("t"))
    return (
        scanned.select("partition", "offset", "t", lateness.alias("lateness"))
        .where(F.col("lateness") > F.lit(float(delay)))
    )


def publish_rate_per_second(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per whole second of publish time (UTC)."""
    return (
        messages.select(
            F.date_trunc("second", "timestamp").alias("second"),
            F.coalesce(F.length("value"), F.lit(0)).alias("bytes"),
        )
        .groupBy("second")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("bigint").alias("bytes"))
    )


def decode_quality_by_partition(messages: DataFrame) -> DataFrame:
    """Per partition: rows decoding completely, partly, not at all, and NaN speeds."""
    decoded = decode_messages(messages, keep=("partition",))
    nulls = sum(F.col(f).isNull().cast("int") for f in POSITION_FIELDS)
    n = len(POSITION_FIELDS)
    return (
        decoded.select("partition", nulls.alias("nulls"), F.isnan("v").alias("nan_v"))
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("nulls") == 0).cast("bigint").alias("complete"),
            F.count_if((F.col("nulls") > 0) & (F.col("nulls") < n)).cast("bigint").alias("partial"),
            F.count_if(F.col("nulls") == n).cast("bigint").alias("all_null"),
            F.count_if(F.coalesce("nan_v", F.lit(False))).cast("bigint").alias("nan_speed"),
        )
    )


def unexpected_payload_keys(messages: DataFrame) -> DataFrame:
    """Top-level keys other than the nine position fields, with message counts."""
    keys = messages.select(F.explode(payload_keys("value")).alias("key_name"))
    return (
        keys.where(~F.col("key_name").isin(*POSITION_FIELDS))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def unknown_links(messages: DataFrame, road_links: DataFrame) -> DataFrame:
    """Decoded link values that name no road link, with message counts.

    Counts are pre-aggregated per link value before the anti-join, so only
    one row per distinct value meets the road network.
    """
    counts = (
        decode_messages(messages, fields=("link",))
        .where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    known = road_links.select(F.col("link_id").alias("link"))
    return counts.join(known, "link", "left_anti")


def validate_positions(messages: DataFrame, road_links: DataFrame) -> DataFrame:
    """Rows failing each validation rule; all four rules are always reported.

    ``null_field``: any of the nine fields null.  ``t_range``: t present but
    NaN or outside the simulated hour.  ``speed``: v present but not above 0.
    ``unknown_link``: link present but no road link.  Per-row checks are
    summed per link value first, so the network lookup sees one row per link.
    """
    decoded = decode_messages(messages)
    any_null = F.lit(False)
    for f in POSITION_FIELDS:
        any_null = any_null | F.col(f).isNull()
    t = F.col("t")
    bad_t = t.isNotNull() & (F.isnan(t) | (t < SIMULATION_START) | (t >= SIMULATION_END))
    bad_v = F.col("v").isNotNull() & ~is_moving("v")
    per_link = decoded.groupBy("link").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("null_field"),
        F.count_if(bad_t).alias("t_range"),
        F.count_if(bad_v).alias("speed"),
    )
    known = road_links.select(F.col("link_id").alias("link"), F.lit(True).alias("known"))
    flagged = per_link.join(known, "link", "left").select(
        "null_field",
        "t_range",
        "speed",
        F.when(F.col("link").isNotNull() & F.col("known").isNull(), F.col("rows"))
        .otherwise(F.lit(0))
        .alias("unknown_link"),
    )
    totals = flagged.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("null_field", "t_range", "speed", "unknown_link")]
    )
    return totals.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("rule"), F.col(c).alias("failing"))
                  for c in ("null_field", "t_range", "speed", "unknown_link")]
            )
        ).alias("r")
    ).select("r.rule", "r.failing")


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded cleanly, with their raw text."""
    return messages.where(is_bad_message("value")).select(
        "partition", "offset", F.col("value").cast("string").alias("raw")
    )


def good_messages(messages: DataFrame) -> DataFrame:
    """Messages that decode cleanly: the complement of :func:`bad_messages`."""
    return messages.where(~is_bad_message("value"))


# Expected-result SQL (DuckDB dialect) over views named after the input tables.

PARTITION_OFFSET_GAPS_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM position_messages
GROUP BY "partition"
"""

REPEATED_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT ("partition", "offset")) AS distinct_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM position_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
"""

PUBLISH_RATE_PER_SECOND_SQL = """
SELECT date_trunc('second', "timestamp") AS second, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM position_messages
GROUP BY 1
"""

_D = DECODED_MESSAGES_SQL

DECODE_QUALITY_BY_PARTITION_SQL = _D + """
, n AS (
  SELECT "partition", v,
         (name IS NULL)::INT + (dn IS NULL)::INT + (orig IS NULL)::INT + (dest IS NULL)::INT
         + (t IS NULL)::INT + (link IS NULL)::INT + (x IS NULL)::INT + (s IS NULL)::INT
         + (v IS NULL)::INT AS nulls
  FROM decoded)
SELECT "partition", count(*) AS rows,
       count(*) FILTER (WHERE nulls = 0) AS complete,
       count(*) FILTER (WHERE nulls > 0 AND nulls < 9) AS partial,
       count(*) FILTER (WHERE nulls = 9) AS all_null,
       count(*) FILTER (WHERE lower(CAST(v AS VARCHAR)) = 'nan') AS nan_speed
FROM n GROUP BY "partition"
"""

UNKNOWN_LINKS_REPORT_SQL = _D + """
SELECT link, count(*) AS messages
FROM decoded
WHERE link IS NOT NULL AND link NOT IN (SELECT link_id FROM road_links)
GROUP BY link
"""

VALIDATE_POSITIONS_SQL = _D + """
, flags AS (
  SELECT (name IS NULL OR dn IS NULL OR orig IS NULL OR dest IS NULL OR t IS NULL
          OR link IS NULL OR x IS NULL OR s IS NULL OR v IS NULL) AS null_field,
         (t IS NOT NULL AND (lower(CAST(t AS VARCHAR)) = 'nan' OR t < 0 OR t >= 3600)) AS t_range,
         (v IS NOT NULL AND NOT (v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan')) AS speed,
         (link IS NOT NULL AND link NOT IN (SELECT link_id FROM road_links)) AS unknown_link
  FROM decoded)
SELECT rule, failing FROM (
  SELECT 'null_field' AS rule, count(*) FILTER (WHERE null_field) AS failing FROM flags
  UNION ALL SELECT 't_range', count(*) FILTER (WHERE t_range) FROM flags
  UNION ALL SELECT 'speed', count(*) FILTER (WHERE speed) FROM flags
  UNION ALL SELECT 'unknown_link', count(*) FILTER (WHERE unknown_link) FROM flags)
"""

LATE_MESSAGE_REPORT_SQL = _D + """
, f AS (
  SELECT "partition", "offset", t,
         max(CASE WHEN isfinite(t) THEN t END) OVER (
           PARTITION BY "partition" ORDER BY "offset"
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM decoded)
SELECT "partition", "offset", t, prior - t AS lateness
FROM f
WHERE isfinite(t) AND prior - t > 30
"""

UNEXPECTED_PAYLOAD_KEYS_SQL = _D + """
, k AS (SELECT unnest(list_distinct(json_keys(o))) AS key_name FROM decoded WHERE o IS NOT NULL)
SELECT key_name, count(*) AS messages
FROM k
WHERE key_name NOT IN ('name', 'dn', 'orig', 'dest', 't', 'link', 'x', 's', 'v')
GROUP BY key_name
"""
