"""Hashes under a new salt, on made-up payments."""

from payrisk.functions.hashing import hash_pii, rehash_dictionary, rekey, salted_sha256
from payrisk.functions.rules import score_transactions
from payrisk.operators.sar import build_sar_queue
from payrisk.plans.privacy import rotate_salt

from .conftest import txn


def test_known_values_get_new_hashes_and_others_stay(spark, make_feed, tmp_path):
    rows = [
        txn("T1", 9000.0, account="A", iban="X", cp="Y", category="CRYPTO", intl=True),
        txn("T2", 5.0, account="B", iban="Y", cp="GONE"),
        txn("T3", 5.0, account="NEW", iban=None, cp=""),
    ]
    silver = score_transactions(hash_pii(make_feed(rows), "old"))
    queue = build_sar_queue(silver)
    queue = queue.selectExpr(*[f"'SUBMITTED' AS {c}" if c == "sar_status" else c for c in queue.columns]).cache()
    # X was only ever seen as an account id, Y as a payee, and "" in a rejected envelope.
    raw = spark.createDataFrame([("A", "Q", "Y"), ("X", None, None), ("B", None, "")], "account_id string, iban string, counterparty_iban string")
    rotate_salt(silver, queue, raw, "old", "new", str(tmp_path))
    got = {r.transaction_id: r for r in spark.read.parquet(f"{tmp_path}/silver").collect()}
    values = spark.createDataFrame([(v,) for v in ["A", "B", "X", "Y", "", "GONE", "NEW"]], "v string")
    new = {r.v: r.h for r in values.select("v", salted_sha256("v", "new").alias("h")).collect()}
    old = {r.v: r.h for r in values.select("v", salted_sha256("v", "old").alias("h")).collect()}
    hashes = {k: (r.account_id_hash, r.iban_hash, r.counterparty_iban_hash, r.stale_hashes) for k, r in got.items()}
    assert hashes == {
        "T1": (new["A"], new["X"], new["Y"], 0),
        "T2": (new["B"], new["Y"], old["GONE"], 1),
        "T3": (old["NEW"], None, new[""], 1),
    }
    assert set(spark.read.parquet(f"{tmp_path}/silver").columns) == {*silver.columns, "stale_hashes"}
    (case,), (before,) = spark.read.parquet(f"{tmp_path}/sar_queue").collect(), queue.collect()
    assert (case.iban_hash, case.counterparty_iban_hash) == (new["X"], new["Y"])
    assert (case.sar_status, case.sar_triggered_at) == ("SUBMITTED", before.sar_triggered_at)


def test_hashes_are_shuffled_as_bytes_and_other_text_stays(spark):
    raw = spark.createDataFrame([("A",), ("B",)], "v string")
    a, b = (r.h for r in raw.select(salted_sha256("v", "old").alias("h")).collect())
    new_a, new_b = (r.h for r in raw.select(salted_sha256("v", "new").alias("h")).collect())
    rows = spark.createDataFrame([(1, a, b), (2, a.upper(), None), (3, "", "erased"), (4, None, a)], "id int, one string, two string")
    done = rekey(rows, rehash_dictionary(raw, "old", "new"), ["one", "two"])
    expected = [(1, new_a, new_b, 0), (2, a.upper(), None, 1), (3, "", "erased", 2), (4, None, new_a, 0)]
    assert sorted(map(tuple, done.collect())) == expected
    joins = done._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")
    assert len(joins) == 3 and "unhex" in joins[-1]
