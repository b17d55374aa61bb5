"""End-to-end chain on small rows: validate, hash, score, route, queue."""

from payrisk.functions.hashing import hash_pii
from payrisk.functions.rules import score_transactions
from payrisk.operators import quality, sar
from payrisk.schema import MANDATORY_FIELDS, SAR_QUEUE_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

from .conftest import txn

# Made-up payments; the IBAN-like values are invented for the test.
ROWS = [
    txn("TXN-A", 49.99, "CARD", "GROCERY", "GB", "GB", False, minute=0, iban="GB00AAA", cp="GB00BBB"),
    txn("TXN-B", 30000.0, "CHAPS", "WIRE_TRANSFER", "KP", "KP", True, minute=1, iban="GB00CCC", cp="GB00AAA"),
    txn("TXN-C", 7500.0, "FPS", "CRYPTO", "GB", "RU", False, minute=2, iban="GB00DDD"),
    txn(None, 100.0, minute=3),
]


def test_schema_is_fixed_and_nullable():
    assert TRANSACTION_COLUMNS[:2] == ["transaction_id", "account_id"] and len(TRANSACTION_COLUMNS) == 13
    assert all(f.nullable for f in TRANSACTION_SCHEMA.fields)
    assert set(MANDATORY_FIELDS) <= set(TRANSACTION_COLUMNS)


def test_chain_routes_every_valid_row_once(make_feed):
    feed = make_feed(ROWS)
    valid = quality.valid_rows(feed)
    rejected = quality.rejected_rows(feed)
    assert valid.count() == 3 and rejected.count() == 1
    scored = score_transactions(hash_pii(valid, "s"))
    routed, standard = sar.route_sar(scored)
    assert {r["transaction_id"] for r in routed.collect()} == {"TXN-B", "TXN-C"}
    assert {r["transaction_id"] for r in standard.collect()} == {"TXN-A"}
    assert "sar_triggered_at" in routed.columns and "sar_triggered_at" not in standard.columns
    queue = sar.build_sar_queue(scored)
    assert queue.columns == SAR_QUEUE_COLUMNS
    assert {r["sar_status"] for r in queue.collect()} == {"PENDING_NCA_REVIEW"}


def test_hashes_are_stable_and_join_across_roles(make_feed):
    once = hash_pii(make_feed(ROWS), "s").collect()
    twice = hash_pii(make_feed(ROWS), "s").collect()
    assert [r["iban_hash"] for r in once] == [r["iban_hash"] for r in twice]
    by_id = {r["transaction_id"]: r for r in once}
    # TXN-A's payer IBAN is TXN-B's payee IBAN: the hashes join.
    assert by_id["TXN-A"]["iban_hash"] == by_id["TXN-B"]["counterparty_iban_hash"]
    other_salt = {r["transaction_id"]: r for r in hash_pii(make_feed(ROWS), "t").collect()}
    assert other_salt["TXN-A"]["iban_hash"] != by_id["TXN-A"]["iban_hash"]


def test_high_value_threshold_is_inclusive_and_configurable(make_feed):
    rows = [txn("L", 4999.99, minute=0), txn("E", 5000.0, minute=1), txn("N", float("nan"), minute=2),
            txn("Z", None, minute=3)]
    feed = quality.valid_rows(make_feed(rows))
    at_default = {r["transaction_id"] for r in quality.high_value_rows(feed).collect()}
    assert at_default == {"E", "N"}
    lower = {r["transaction_id"] for r in quality.high_value_rows(feed, 4999.99).collect()}
    assert lower == {"L", "E", "N"}


def test_split_envelopes_and_rule_file_scoring(spark, tmp_path):
    import datetime as dt

    from payrisk.functions.rules import score_with_rule_file
    from payrisk.schema import ENVELOPE_SCHEMA

    t0 = dt.datetime(2024, 1, 15, 10, tzinfo=dt.timezone.utc)
    # Made-up bodies: one complete record and one broken body.
    bodies = [b'{"transaction_id":"T1","account_id":"A","amount_gbp":6000,"transaction_type":"FPS",'
              b'"event_timestamp":"2024-01-15T10:00:00Z"}', b'{"transaction_id":']
    env = spark.createDataFrame([(i, t0, str(i), None, None, b) for i, b in enumerate(bodies)], ENVELOPE_SCHEMA)
    valid, rejected = quality.split_envelopes(env)
    assert valid.count() == 1 and rejected.count() == 1
    path = tmp_path / "rules.json"
    path.write_text('{"high_value_threshold_gbp": 7000}')
    assert score_with_rule_file(valid, str(path)).first()["risk_high_value"] == 0.0
    assert score_with_rule_file(valid).first()["risk_high_value"] == 1.0
