"""Risk flags, scores and labels, including all 32 flag combinations."""

import itertools

import pytest

from payrisk.functions.rules import RuleSet, load_rule_file, score_transactions
from payrisk.operators.rulesets import flag_combination_profile

from .conftest import txn

# (id, amount, type, category, country, ip, international, expected flags, score, label)
FIXTURE_ROWS = [
    ("TXN-LOW", 49.99, "CARD", "GROCERY", "GB", "GB", False, "00000", 0.0, "LOW"),
    ("TXN-HV", 7500.0, "FPS", "RETAIL", "GB", "GB", False, "10000", 0.35, "ELEVATED"),
    ("TXN-INTL", 3000.0, "CHAPS", "WIRE_TRANSFER", "IR", "IR", True, "01101", 0.55, "ENHANCED_DUE_DILIGENCE"),
    ("TXN-CRYPTO", 2000.0, "CARD", "CRYPTO", "GB", "GB", False, "00101", 0.35, "ELEVATED"),
    ("TXN-ROUND", 10000.0, "BACS", "MONEY_TRANSFER", "GB", "RU", False, "10111", 0.8, "SAR_ELIGIBLE"),
    ("TXN-SAR", 25000.0, "CHAPS", "WIRE_TRANSFER", "KP", "KP", True, "11101", 0.9, "SAR_ELIGIBLE"),
    ("TXN-003", 8750.0, "CHAPS", "WIRE_TRANSFER", "DE", "DE", True, "11100", 0.75, "SAR_ELIGIBLE"),
    ("TXN-C", 7500.0, "FPS", "CRYPTO", "GB", "RU", False, "10110", 0.65, "SAR_ELIGIBLE"),
]


def _scored(make_feed, rows, rules=None):
    df = make_feed(rows)
    return {r["transaction_id"]: r for r in (score_transactions(df, rules) if rules else score_transactions(df)).collect()}


def test_fixture_rows_score_as_documented(make_feed):
    rows = [txn(i, a, t, c, co, ip, intl, minute=k) for k, (i, a, t, c, co, ip, intl, *_rest) in enumerate(FIXTURE_ROWS)]
    got = _scored(make_feed, rows)
    for tid, *_x, flags, score, label in FIXTURE_ROWS:
        r = got[tid]
        assert "".join(str(int(r[f])) for f in
                       ["risk_high_value", "risk_international", "risk_merchant_category", "risk_geo_mismatch",
                        "risk_round_amount"]) == flags, tid
        assert r["risk_score"] == pytest.approx(score)
        assert r["risk_label"] == label


def test_all_32_flag_combinations(make_feed):
    rows = []
    for k, (hv, intl, cat, geo, rnd) in enumerate(itertools.product([0, 1], repeat=5)):
        amount = (10000.0 if rnd else 7500.5) if hv else (2000.0 if rnd else 450.0)
        rows.append(txn(f"T{k:02d}", amount, category="CRYPTO" if cat else "GROCERY",
                        country="GB", ip="FR" if geo else "GB", intl=bool(intl), minute=k))
    prof = flag_combination_profile(score_transactions(make_feed(rows))).collect()
    assert len(prof) == 32
    labels = [r["risk_label"] for r in prof]
    # Counts of each label over the 32 combinations.
    assert labels.count("LOW") == 3
    assert labels.count("ELEVATED") == 8
    assert labels.count("ENHANCED_DUE_DILIGENCE") == 9
    assert labels.count("SAR_ELIGIBLE") == 12


def test_boundaries_and_nulls(make_feed):
    rows = [
        txn("A0", 0.0, minute=0), txn("A1", -1000.0, minute=1), txn("A2", 999.99, minute=2),
        txn("A3", 1000.0, minute=3), txn("A4", 1000.50, minute=4), txn("A5", 4999.99, minute=5),
        txn("A6", 5000.0, minute=6), txn("A7", float("nan"), minute=7),
        txn("C1", 10.0, category="crypto", minute=8), txn("C2", 10.0, country="kp", ip="kp", minute=9),
        txn("C3", 10.0, country="KP", ip="KP", intl=None, minute=10), txn("C4", 10.0, ip=None, minute=11),
        txn("C5", 10.0, category="CRYPTO ", minute=12),
    ]
    r = _scored(make_feed, rows)
    assert r["A0"]["risk_round_amount"] == 0.0 and r["A1"]["risk_round_amount"] == 0.0
    assert r["A3"]["risk_round_amount"] == 1.0 and r["A4"]["risk_round_amount"] == 0.0
    assert r["A5"]["risk_high_value"] == 0.0 and r["A6"]["risk_high_value"] == 1.0
    assert r["A6"]["risk_round_amount"] == 1.0 and r["A6"]["risk_score"] == pytest.approx(0.5)
    # NaN is above every number but never a round amount.
    assert r["A7"]["risk_high_value"] == 1.0 and r["A7"]["risk_round_amount"] == 0.0
    assert r["C1"]["risk_merchant_category"] == 1.0
    assert r["C2"]["risk_international"] == 0.0
    assert r["C3"]["risk_international"] == 1.0
    assert r["C4"]["risk_geo_mismatch"] == 0.0
    assert r["C5"]["risk_merchant_category"] == 0.0


def test_label_thresholds_on_exact_scores(make_feed):
    rows = [
        txn("S02", 10.0, intl=True, minute=0),  # 0.2
        txn("S04", 10.0, intl=True, category="CRYPTO", minute=1),  # 0.4
        txn("S06", 7000.5, ip="FR", minute=2),  # 0.35 + 0.10
        txn("S06b", 5000.0, ip="FR", minute=3),  # 0.35 + 0.10 + 0.15 = 0.6
    ]
    r = _scored(make_feed, rows)
    assert r["S02"]["risk_label"] == "ELEVATED"
    assert r["S04"]["risk_label"] == "ENHANCED_DUE_DILIGENCE"
    assert r["S06"]["risk_label"] == "ENHANCED_DUE_DILIGENCE"
    assert r["S06b"]["risk_score"] == pytest.approx(0.6) and r["S06b"]["risk_label"] == "SAR_ELIGIBLE"


def test_rule_set_from_nested_file(tmp_path, make_feed):
    path = tmp_path / "rules.json"
    path.write_text('{"high_value_threshold_gbp": 100, "weights": {"high_value_weight": 0.7, "velocity_weight": 0.05}}')
    rules = load_rule_file(str(path))
    assert rules.weight("risk_round_amount") == 0.05
    r = _scored(make_feed, [txn("X", 150.0)], rules)
    assert r["X"]["risk_score"] == pytest.approx(0.7) and r["X"]["risk_label"] == "SAR_ELIGIBLE"
    with pytest.raises(FileNotFoundError):
        load_rule_file(str(tmp_path / "missing.json"))
    assert load_rule_file(None) == RuleSet()
