"""Read endpoints: bounded pages, lookups and their errors."""

from __future__ import annotations

import pytest

from linkflow.operators import reads
from linkflow.plans import batch
from linkflow.schema import STEP_LOG_SCHEMA, WINDOW_LOG_SCHEMA


@pytest.fixture(scope="module")
def step_log(spark):
    nan = float("nan")
    # Made-up changelog rows: a revision, an exact copy, null keys, NaN speeds.
    rows = [
        (5.0, "E1I4", 2, 40.0, 30.0, 50.0, 0),
        (5.0, "E1I4", 3, 30.0, 10.0, 50.0, 1),
        (5.0, "E1I4", 3, 30.0, 10.0, 50.0, 1),
        (None, None, 1, None, None, None, 2),
        (5.0, "N1I1", 1, nan, 30.0, nan, 0),
        (10.0, "e1i4", 1, 40.0, 40.0, 40.0, 0),
    ]
    return spark.createDataFrame(rows, STEP_LOG_SCHEMA)


@pytest.mark.parametrize("limit", [0, 501, -1, 2.5, True])
def test_limits_outside_range_are_rejected(step_log, limit):
    with pytest.raises(ValueError):
        reads.stats_page(step_log, limit)


@pytest.mark.parametrize("limit", [1, 500])
def test_limits_at_the_bounds_are_accepted(step_log, limit):
    assert reads.stats_page(step_log, limit).count() == min(limit, 6)


def test_page_order_nulls_first_and_repeats_kept(step_log):
    rows = reads.stats_page(step_log, 20).collect()
    assert rows[0].t is None
    assert [r.vcount for r in rows[1:4]] == [2, 3, 3]
    assert "batch_id" not in reads.stats_page(step_log).columns


def test_lookup_is_exact_and_not_found_is_an_error(step_log):
    assert reads.link_stats_lookup(step_log, "E1I4").count() == 3
    with pytest.raises(reads.NotFoundError, match="H1H2"):
        reads.link_stats_lookup(step_log, "H1H2")
    with pytest.raises(reads.NotFoundError):
        reads.link_stats_lookup(step_log, "e1i4 ")


def test_window_page_filter(spark):
    # Made-up window rows, one with an empty link and one with null keys.
    rows = [(0, "E1I4", 3, 40.0, 30.0, 50.0, 0), (30, "", 1, 1.0, 1.0, 1.0, 0),
            (None, None, 1, None, None, None, 1)]
    log = spark.createDataFrame(rows, WINDOW_LOG_SCHEMA)
    assert reads.window_stats_page(log).count() == 3
    assert reads.window_stats_page(log, "").count() == 1
    assert reads.window_stats_page(log, "nope").count() == 0


def test_current_page_uses_latest_revision(step_log):
    rows = reads.stats_page_current(step_log, 20).collect()
    keys = [(r.t, r.link) for r in rows]
    assert len(keys) == len(set(keys)) == 4
    e1 = [r for r in rows if r.link == "E1I4"][0]
    assert e1.vcount == 3


def test_lookups_of_missing_links_go_on(spark, sf0001):
    found = batch.link_stats_lookup_missing(spark, sf0001, ("nowhere", "", "H1H2", " H1H2 ")).collect()
    assert [(r.link, r.not_found, r.rows) for r in found] == [
        ("nowhere", True, 0), ("", True, 0), ("H1H2", False, 20), (" H1H2 ", True, 0)]
