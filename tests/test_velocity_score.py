"""Velocity as a sixth flag beside the rules of the active rule set."""

import os

import pytest

from payrisk.plans import scoring


@pytest.fixture
def folder(spark, data_dir, make_feed, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("transactions", "risk_rule_sets"):
        os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")

    def build(threshold, weight):
        active = scoring.effective_rule_set(spark, source).first()["rule_set_id"]
        rules = spark.createDataFrame([(active, threshold, weight)], "rule_set_id long, velocity_threshold long, velocity_flag_weight double")
        rules.write.mode("overwrite").parquet(str(tmp_path / "velocity_rules.parquet"))
        return str(tmp_path)

    return build


def test_without_weight_the_score_is_that_of_the_five_flags(spark, folder):
    base = folder(None, None)
    five = scoring.configured_scoring(spark, base).select("transaction_id", "risk_score", "risk_label").distinct()
    six = scoring.velocity_score(spark, base).select("transaction_id", "risk_score", "risk_label")
    assert six.count() > 100
    assert six.exceptAll(five).count() == 0


def test_fast_accounts_score_higher(spark, folder):
    plain = {r["transaction_id"]: r["risk_score"] for r in scoring.velocity_score(spark, folder(None, 0.0)).collect()}
    rows = scoring.velocity_score(spark, folder(1, 0.25)).collect()
    assert {r["risk_velocity"] for r in rows} == {0.0, 1.0}
    for r in rows:
        assert r["risk_velocity"] == (r["velocity_count"] > 1)
        assert r["risk_score"] == pytest.approx(plain[r["transaction_id"]] + 0.25 * r["risk_velocity"])
