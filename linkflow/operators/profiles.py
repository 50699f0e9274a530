"""Speed profiles of any period, from small stored summaries of the raw table.

A summary holds what can be merged: count, sum, least and greatest speed, and a
quantile sketch, per window and link.  Summaries are stored by raw batch.  A new
batch is summarised from its own rows, a batch that is there already is skipped,
and a period is answered by merging the summaries of its windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.columns import WINDOW_SECONDS, time_bucket
from linkflow.operators.raw import dedupe_raw_positions

#: Size of a sketch; its ranks are off by less than half a percent.
SKETCH_SIZE = 800
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
SUMMARY_SCHEMA = ("window_start bigint, link string, records bigint, speeds bigint, total double, "
                  "min_speed double, max_speed double, sketch binary, batch_id bigint")


def summarise(raw: DataFrame) -> DataFrame:
    """One mergeable summary per batch, window and link of the raw rows."""
    number = F.when(~F.isnan("v"), F.col("v"))
    return raw.groupBy("batch_id", time_bucket("t").alias("window_start"), "link").agg(
        F.count("*").alias("records"), F.count("v").alias("speeds"), F.sum("v").alias("total"),
        F.min("v").alias("min_speed"), F.max("v").alias("max_speed"),
        F.kll_sketch_agg_double(number, F.lit(SKETCH_SIZE)).alias("sketch"))


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries stored at ``path``; none if nothing has been stored yet."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def add_batches(raw: DataFrame, path: str) -> None:
    """Summarise the batches of ``raw`` that ``path`` doesn't hold yet.

    Of a batch that the raw table holds twice, the first write counts.  Summaries
    lie in a folder per batch, so finding the new ones reads no stored data, and
    writing one again replaces it.
    """
    known = stored_summaries(raw.sparkSession, path).select("batch_id").distinct()
    new = dedupe_raw_positions(raw.join(known, "batch_id", "left_anti"))
    (summarise(new).repartition("batch_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def speed_profile(summaries: DataFrame, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """Records, mean, least, greatest speed and percentiles per period and link.

    Periods are half-open, with bounds that are multiples of the window's width;
    they may overlap.  NaN speeds make the mean and the maximum NaN and are left
    out of the percentiles.
    """
    for start, end in periods:
        if start % WINDOW_SECONDS or end % WINDOW_SECONDS or start >= end:
            raise ValueError(f"a period must span whole windows of {WINDOW_SECONDS} seconds, got {start} to {end}")
    spans = F.array(*[F.struct(F.lit(a).cast("bigint").alias("period_start"), F.lit(b).cast("bigint").alias("period_end"))
                      for a, b in periods])
    inside = summaries.select(F.explode(spans).alias("_period"), "*").select("_period.*", "*").where(
        (F.col("window_start") >= F.col("period_start")) & (F.col("window_start") < F.col("period_end")))
    merged = inside.groupBy("period_start", "period_end", "link").agg(
        F.sum("records").alias("records"), (F.sum("total") / F.sum("speeds")).alias("average_speed"),
        F.min("min_speed").alias("min_speed"), F.max("max_speed").alias("max_speed"),
        F.kll_merge_agg_double("sketch").alias("sketch"))
    held = F.kll_sketch_get_n_double("sketch") > 0
    return merged.withColumns({
        name: F.when(held, F.kll_sketch_get_quantile_double("sketch", F.lit(q))) for name, q in QUANTILES.items()
    }).drop("sketch")
