"""Speed profiles from stored summaries against exact values over the raw rows."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest

from linkflow.operators import profiles
from linkflow.operators.raw import dedupe_raw_positions
from linkflow.plans import batch
from linkflow.session import new_run_dir
from linkflow.sources.tables import read_table

PERIODS = ((0, 900), (900, 1800), (1800, 2700), (2700, 3600), (0, 3600))


def test_profiles_of_periods(spark, sf001):
    speeds = defaultdict(list)
    for r in dedupe_raw_positions(read_table(spark, sf001, "raw_positions")).collect():
        for start, end in PERIODS:
            if r.t is not None and start <= r.t < end:
                speeds[start, end, r.link].append(r.v)
    found = {(r.period_start, r.period_end, r.link): r for r in batch.speed_profile_for_period(spark, sf001).collect()}
    assert set(found) == set(speeds)
    for key, row in found.items():
        values = [v for v in speeds[key] if v is not None]
        numbers = sorted(v for v in values if not math.isnan(v))
        assert row.records == len(speeds[key])
        if len(numbers) < len(values):
            assert math.isnan(row.average_speed) and math.isnan(row.max_speed)
        elif values:
            assert math.isclose(row.average_speed, fmean(values)) and row.max_speed == max(values)
        assert row.min_speed == (min(numbers) if numbers else row.min_speed)
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            if not numbers:
                assert value is None
                continue
            slack = 0.01 * len(numbers) + 1
            assert value in numbers
            assert bisect_left(numbers, value) + 1 - slack <= q * len(numbers) <= bisect_right(numbers, value) + slack


def test_batches_are_summarised_once(spark, sf0001):
    raw, path = read_table(spark, sf0001, "raw_positions"), f"{new_run_dir(spark, 'test-profiles')}/summaries"
    middle = raw.agg({"batch_id": "avg"}).first()[0]
    rows = lambda: sorted(map(str, profiles.speed_profile(profiles.stored_summaries(spark, path), PERIODS).collect()))
    profiles.add_batches(raw.where(raw["batch_id"] < middle), path)
    first = rows()
    profiles.add_batches(raw.where(raw["batch_id"] < middle), path)
    assert rows() == first
    profiles.add_batches(raw, path)
    counted = profiles.stored_summaries(spark, path).agg({"records": "sum"}).first()[0]
    assert counted == dedupe_raw_positions(raw).count()


def test_periods_span_whole_windows(spark):
    with pytest.raises(ValueError):
        profiles.speed_profile(spark.createDataFrame([], profiles.SUMMARY_SCHEMA), [(0, 45)])
