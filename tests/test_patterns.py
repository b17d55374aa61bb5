"""Passed-on money and split payments against nested loops over small made-up feeds."""

import datetime as dt
import random

import pytest

from payrisk.functions.hashing import hash_pii, salted_sha256
from payrisk.functions.rules import score_transactions
from payrisk.operators.patterns import first_payee_payments, linked_payments, mule_passthrough
from payrisk.operators.trail import money_trail
from payrisk.operators.velocity import account_velocity
from payrisk.plans.common import raw_iban_flags

from .conftest import txn

HOUR = 60
DAY = 24 * HOUR


@pytest.fixture
def silver(make_feed):
    return lambda rows: score_transactions(hash_pii(raw_iban_flags(make_feed(rows)), "s"))


def _hashes(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", salted_sha256("v", "s").alias("h"))
    return {r.h: r.v for r in rows.collect()}


def test_passthrough_equals_nested_loop(spark, silver):
    draw = random.Random(4)
    names = ["HOT", "A", "B", "C", "", None]
    rows = []
    for i in range(500):
        payer, payee = ("HOT" if draw.random() < 0.35 else draw.choice(names) for _ in range(2))
        amount = draw.choice([5000.0, 4999.99, 12.34, 0.1, -7.0, 0.0, 9000.0, float("nan"), float("inf"), 1e16, 1e29])
        rows.append(txn(f"T{i}", amount, minute=draw.choice([0, DAY, 2 * DAY, draw.randint(0, 6 * DAY)]), iban=payer, cp=payee, seq=i))
    got = {r.transaction_id: r for r in mule_passthrough(silver(rows)).collect()}
    want = {}
    finite = [r for r in rows if abs(r[4]) < float("inf")]
    for r in finite:
        later = [o for o in finite if r[3] and o[2] == r[3] and o[4] > 0 and dt.timedelta(0) < o[9] - r[9] <= dt.timedelta(hours=24)]
        if r[4] >= 5000 and later:
            want[r[0]] = (len(later), sum(o[4] for o in later), min(o[9] for o in later), r)
    assert len(want) > 50 and got.keys() == want.keys()
    for name, (count, total, first, row) in want.items():
        found = got[name]
        assert found.onward_count == count and found.onward_amount_gbp == pytest.approx(total, rel=1e-12)
        assert found.onward_share == pytest.approx(total / row[4], rel=1e-12)
        assert found.first_onward_at.astimezone(dt.timezone.utc) == first


def test_linked_runs_equal_nested_loop(spark, silver):
    draw = random.Random(5)
    rows = [txn(f"R{i}", 0.015, minute=i * DAY, account="LONG", cp="P", seq=i) for i in range(40)]
    rows += [txn("R-last", 4999.99, minute=40 * DAY, account="LONG", cp="P"), txn("R-other", 4999.0, minute=41 * DAY + 1, account="LONG", cp="P")]
    for i in range(600):
        account = "HOT" if draw.random() < 0.4 else draw.choice("AB")
        amount = draw.choice([4999.99, 2500.005, 1200.0, 0.004, -3.0, 5000.0, float("nan")])
        rows.append(txn(f"T{i}", amount, minute=draw.randint(0, 60 * DAY), account=account, cp=draw.choice(["P", "Q", "", None]), seq=i))
    names = _hashes(spark, ["LONG", "HOT", "A", "B", "P", "Q"])
    got = sorted(
        (names[r[0]], names[r[1]], *(t.astimezone(dt.timezone.utc) for t in r[2:4]), *r[4:]) for r in linked_payments(silver(rows)).collect()
    )
    pence = {4999.99: 499999, 4999.0: 499900, 2500.005: 250001, 1200.0: 120000, 0.004: 0, 0.015: 2}
    groups, want = {}, []
    for r in sorted(rows, key=lambda r: r[9]):
        if 0 < r[4] < 5000 and r[3]:
            groups.setdefault((r[1], r[3]), []).append((r[9], pence[r[4]]))
    for parties, payments in groups.items():
        runs = [[payments[0]]]
        for one in payments[1:]:
            if one[0] - runs[-1][-1][0] <= dt.timedelta(hours=24):
                runs[-1].append(one)
            else:
                runs.append([one])
        want += [(*parties, x[0][0], x[-1][0], len(x), sum(p for _, p in x) / 100) for x in runs if len(x) > 1 and sum(p for _, p in x) >= 500000]
    assert got == sorted(want) and any(r[0] == "LONG" and r[4] == 41 for r in got)


def test_running_amounts_lose_nothing(make_feed):
    amounts = {0: 1e300, 30: 0.12345678, 61: 1e16, 90: 1e22, 151: 2.5}
    found = account_velocity(make_feed([txn(f"V{m}", a, minute=m) for m, a in amounts.items()])).collect()
    assert {r.transaction_id: r.velocity_amount_gbp for r in found} == {
        "V0": 1e300, "V30": 1e300, "V61": 1e16, "V90": 1e22 + 1e16, "V151": 2.5,
    }
    alone = account_velocity(make_feed([txn("V", 0.12345678)])).first()
    assert alone.velocity_amount_gbp == 0.12345678


def test_first_payments_equal_nested_loop(silver):
    draw = random.Random(6)
    rows = []
    for i in range(500):
        account, payee = (draw.choice(["HOT", "HOT", *(f"{n}" for n in range(20)), *extra]) for extra in ([], ["", None]))
        amount = draw.choice([5000.0, 4999.99, 7000.0, -7.0, float("nan"), float("inf")])
        rows.append(txn(f"T{i}", amount, minute=draw.choice([0, 1, 59, 60, draw.randint(0, DAY)]), account=account, cp=payee, seq=i))
    got = {r.transaction_id: (r.other_payers, r.payee_first_paid_at.astimezone(dt.timezone.utc)) for r in first_payee_payments(silver(rows)).collect()}
    want = {}
    for r in rows:
        same = [o for o in rows if r[3] and o[3] == r[3]]
        if 5000 <= r[4] < float("inf") and same and not any(o[1] == r[1] and o[9] < r[9] for o in same):
            want[r[0]] = (len({o[1] for o in same if o[9] < r[9]}), min(o[9] for o in same))
    assert len(want) > 50 and got == want


def test_money_trail_equals_search_from_each_reported_payment(spark, silver, tmp_path):
    draw = random.Random(7)
    names = ["HOT", *(f"{n}" for n in range(8)), "", None]
    # A chain of twelve hops, each exactly one interval after the last.
    rows = [txn(f"C{i}", 5000.0 if i else 1.0, minute=i * DAY, iban=f"chain{i}", cp=f"chain{i + 1}", seq=i) for i in range(13)]
    for i in range(500):
        payer, payee = ("HOT" if draw.random() < 0.2 else draw.choice(names) for _ in range(2))
        amount = draw.choice([5000.0, 9000.0, 4999.99, -7.0, 0.0, float("nan"), float("inf")])
        rows.append(txn(f"T{i}", amount, minute=draw.choice([0, DAY, draw.randint(0, 4 * DAY)]), iban=payer, cp=payee, seq=i))
    reported = ["C0", "gone", *(f"T{i}" for i in range(0, 500, 60))]
    trail = money_trail(silver(rows), spark.createDataFrame([(r,) for r in reported * 2], "transaction_id string"), str(tmp_path))
    got = {r.transaction_id: r.hops for r in trail.collect()}
    transfers = [r for r in rows if 0 < r[4] < float("inf") and r[3]]
    newest = [r for r in transfers if r[0] in reported]
    want = {r[0]: 0 for r in newest}
    while newest:
        onward = [
            b for b in transfers
            if b[0] not in want and b[4] >= 5000 and any(a[3] == b[2] and dt.timedelta(0) < b[9] - a[9] <= dt.timedelta(hours=24) for a in newest)
        ]
        want |= {b[0]: want[newest[0][0]] + 1 for b in onward}
        newest = onward
    assert want["C12"] == 12 and len(want) > 40 and trail.count() == len(got) and got == want


def test_money_trail_without_reported_payments(spark, silver, tmp_path):
    nothing = spark.createDataFrame([], "transaction_id string")
    assert money_trail(silver([txn("T", 5000.0, iban="A", cp="B")]), nothing, str(tmp_path)).count() == 0
