"""Properties that must hold for any input: codec round trip and batch splits."""

from __future__ import annotations

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkflow.functions.codec import decode_messages, encode_positions
from linkflow.operators.changelog import latest_view
from linkflow.operators.stats import step_stats
from linkflow.schema import MESSAGE_SCHEMA, POSITION_SCHEMA
from linkflow.session import new_run_dir
from linkflow.sources.tables import read_table
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming import consumer as C
from tests.compare import rows_equal

texts = st.one_of(st.none(), st.text(max_size=12))
doubles = st.one_of(st.none(), st.floats(allow_infinity=False), st.just(float("nan")))
position = st.tuples(texts, st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), texts, texts,
                     doubles, texts, doubles, doubles, doubles)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(position, min_size=1, max_size=40))
def test_encode_then_decode_gives_back_every_field(spark, rows):
    df = spark.createDataFrame(rows, POSITION_SCHEMA)
    back = decode_messages(df.select(encode_positions(df).alias("value"))).collect()
    assert len(back) == len(rows)
    for expected, got in zip(rows, back):
        for a, b in zip(expected, got):
            if isinstance(a, float) and math.isnan(a):
                assert isinstance(b, float) and math.isnan(b)
            else:
                assert a == b


def test_any_batch_split_gives_the_batch_result(spark, sf0001):
    messages = read_table(spark, sf0001, "position_messages").cache()
    expected = step_stats(decode_messages(messages))
    total = messages.count()
    for seed in (3, 17):
        rng = random.Random(seed)
        batches = rng.randint(2, 6)
        salt = rng.randint(0, 10**6)
        folder = f"{new_run_dir(spark, 'split')}/topic"
        bucket = F.pmod(F.xxhash64("partition", "offset", F.lit(salt)), F.lit(batches))
        for b in range(batches):
            messages.where(bucket == b).coalesce(1).write.mode("append").parquet(folder)
        run = new_run_dir(spark, "split-run")
        stream = C.decoded_positions(
            read_topic_stream(spark, folder=folder, max_files_per_trigger=1))
        q = C.start_changelog(step_stats(stream), f"{run}/stats", f"{run}/ck")
        C.await_all(spark, [q])
        log = C.read_step_log(spark, f"{run}/stats")
        current = latest_view(log).drop("last_batch")
        ok, why = rows_equal([tuple(r) for r in current.collect()],
                             [tuple(r) for r in expected.collect()])
        assert ok, why
        assert current.agg(F.sum("vcount")).first()[0] == total
    assert spark.read.schema(MESSAGE_SCHEMA).parquet(folder).count() == total


def test_late_messages_for_any_block_size(spark):
    from collections import Counter

    from linkflow.operators.topic_checks import late_messages

    rng = random.Random(5)
    rows, values = [], {}
    # Made-up topic log: 3 partitions, offset gaps and repeats, odd times.
    for p in range(3):
        offset = 0
        for _ in range(60):
            offset += rng.choice([1, 1, 1, 2, 5])
            t = rng.choice([rng.uniform(0, 600), float("nan"), None, float("inf"),
                            rng.uniform(0, 50)])
            text = "oops" if t is None else '{"t": %s}' % ("NaN" if t != t else
                                                        "Infinity" if t == float("inf") else repr(t))
            copies = 2 if rng.random() < 0.1 else 1
            for _ in range(copies):
                rows.append((None, bytearray(text.encode()), "vehicle_positions", p, offset, None, 0))
            values[(p, offset)] = None if t is None else t
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    expected = Counter()
    for (p, o, *_rest) in [(r[3], r[4]) for r in rows]:
        t = values[(p, o)]
        prior = [u for (q, k), u in values.items()
                 if q == p and k < o and u is not None and math.isfinite(u)]
        if t is not None and math.isfinite(t) and prior and max(prior) - t > 30:
            expected[(p, o, t, max(prior) - t)] += 1
    for block in (1, 3, 1 << 16):
        got = Counter((r.partition, r.offset, r.t, r.lateness)
                      for r in late_messages(df, 30.0, block).collect())
        assert got == expected, block
