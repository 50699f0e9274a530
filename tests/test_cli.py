"""The command line lists jobs, passes typed parameters and runs the consumer."""

from __future__ import annotations

import pytest

from linkflow import __main__ as cli
from linkflow.plans import batch


def test_every_job_is_listed(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "moving_window_stats" in out and "consumer_fan_out" in out


def test_parameters_take_the_type_of_their_default():
    params = cli._parse_params(batch.link_stats_lookup, ["link=H1H2", "limit=50"])
    assert params == {"link": "H1H2", "limit": 50}
    with pytest.raises(SystemExit):
        cli._parse_params(batch.stats_page, ["nope=1"])


def test_run_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "page")
    assert cli.main(["run", "stats_page", "--data", sf0001, "--param", "limit=5",
                     "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_publish_then_consume_once(spark, sf0001, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "consumer")
    assert cli.main(["publish", "--data", sf0001, "--folder", topic]) == 0
    assert cli.main(["consume", "--folder", topic, "--out", root, "--once", "--no-console"]) == 0
    raw = spark.read.parquet(f"{root}/raw_data")
    published = spark.read.parquet(topic)
    assert raw.count() == published.count() > 0
