"""Command-line job resolution and parameters."""

import pytest

from payrisk import cli
from payrisk.plans import reports


def test_resolve_and_params():
    assert cli.resolve("reports.kpi_dashboard") is reports.kpi_dashboard
    assert cli.parse_params(["k=100", "as_of=2024-01-30T12:30:00Z", "window=5 minutes"]) == {
        "k": 100, "as_of": "2024-01-30T12:30:00Z", "window": "5 minutes"}
    for bad in ("reports.scored_valid_missing", "os.path", "reports"):
        with pytest.raises(SystemExit):
            cli.resolve(bad)
    with pytest.raises(SystemExit):
        cli.parse_params(["novalue"])


def test_main_writes_the_result(spark, data_dir, tmp_path, capsys):
    import os

    out = str(tmp_path / "profile")
    assert cli.main(["intake.feed_profile", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert cli.main(["monitors.lateness_profile", os.path.join(data_dir, "sf0.001"), "--param", "candidates=[5,10]"]) == 0
    assert '"rows": 2' in capsys.readouterr().out
