"""Sequence numbers and runs, with one key holding most of the rows."""

from __future__ import annotations

import random
from collections import defaultdict

from linkflow.operators.sequences import run_id, sequence_number


def _rows(seed: int = 7, n: int = 20000):
    rng = random.Random(seed)
    # Made-up rows: one hot key holds about half of them.
    return [("hot" if rng.random() < 0.5 else f"k{rng.randint(0, 50)}", float(i),
             rng.choice(["a", "b", None])) for i in range(n)]


def test_positions_per_key_with_a_hot_key(spark):
    rows = _rows()
    # The join makes the input order depend on the plan, as in real use.
    df = spark.createDataFrame(rows, "name string, t double, v string").repartition(7)
    df = df.join(df.select("name").distinct(), "name")
    got = {(r.name, r.t): r.seq for r in sequence_number(df, ["name"], "t").collect()}
    by_key = defaultdict(list)
    for name, t, _ in rows:
        by_key[name].append(t)
    expected = {(k, t): i + 1 for k, ts in by_key.items() for i, t in enumerate(sorted(ts))}
    assert got == expected


def test_runs_change_exactly_where_the_value_changes(spark):
    rows = _rows(11, 5000)
    df = spark.createDataFrame(rows, "name string, t double, v string")
    runs = {(r.name, r.t): (r.v, r.run) for r in run_id(df, "name", "t", "v").collect()}
    by_key = defaultdict(list)
    for name, t, v in rows:
        by_key[name].append((t, v))
    for name, items in by_key.items():
        items.sort()
        seen = set()
        for (t0, v0), (t1, v1) in zip(items, items[1:]):
            same = runs[(name, t0)] == runs[(name, t1)]
            assert same == (v0 == v1)
        for t, v in items:
            seen.add(runs[(name, t)])
        starts = 1 + sum(1 for (_, a), (_, b) in zip(items, items[1:]) if a != b)
        assert len(seen) == starts
