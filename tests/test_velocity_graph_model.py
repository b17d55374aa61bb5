"""Operators checked against brute-force versions on small, odd inputs."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from payrisk.operators.graph import connected_components
from payrisk.operators.model import fit_outcome_model
from payrisk.operators.velocity import account_velocity
from payrisk.schema import FLAG_COLUMNS

from .conftest import txn


def test_velocity_matches_brute_force_across_slices(make_feed):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        acc = "HOT" if i % 3 else f"A{i % 7}"
        minute = rnd.randint(0, 4 * 24 * 60)
        amount = float("nan") if i == 17 else round(rnd.uniform(1, 500), 2)
        rows.append(txn(f"V{i}", amount, account=acc, minute=minute, seq=i))
    rows.append(txn("TIE", 5.0, account="HOT", minute=600, seq=999))
    rows.append(txn("TIE2", 5.0, account="HOT", minute=600, seq=1000))
    df = make_feed(rows)
    got = {r["transaction_id"]: (r["velocity_count"], r["velocity_amount_gbp"])
           for r in account_velocity(df, "1 hour").collect()}
    narrow = {r["transaction_id"]: (r["velocity_count"], r["velocity_amount_gbp"])
              for r in account_velocity(df, "1 hour", slice_micros=3600 * 10**6).collect()}
    assert {k: v[0] for k, v in narrow.items()} == {k: v[0] for k, v in got.items()}
    by_id = {r[0]: r for r in rows}
    for tid, r in by_id.items():
        peers = [p for p in rows if p[1] == r[1] and r[9] - dt.timedelta(hours=1) <= p[9] <= r[9]]
        count, total = got[tid]
        assert count == len(peers), tid
        want = sum(p[4] for p in peers)
        assert (math.isnan(want) and math.isnan(total)) or total == pytest.approx(want), tid


def test_velocity_amount_with_values_beyond_exact_sums(make_feed):
    amounts = {0: float("inf"), 70: 1e30, 75: 2.5, 140: 0.1, 141: 0.2, 210: float("-inf"), 211: float("inf"), 300: None, 400: 1e30,
               470: 7.0}
    df = make_feed([txn(f"V{m}", a, minute=m) for m, a in amounts.items()])
    got = {r["transaction_id"]: r["velocity_amount_gbp"] for r in account_velocity(df, "1 hour").collect()}
    assert math.isnan(got.pop("V211"))
    assert got == {"V0": float("inf"), "V70": 1e30, "V75": 1e30, "V140": 0.1, "V141": 0.3, "V210": float("-inf"), "V300": None,
                   "V400": 1e30, "V470": 7.0}


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # a long chain and a hub, the hard shapes for label propagation
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges += [("hub", f"n{i:03d}") for i in range(0, 120, 9)]
    all_nodes = sorted(set(nodes) | {a for a, _ in edges} | {b for _, b in edges} | {"lonely"})
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in all_nodes], "node string")
    got = {r["node"]: r["component_id"] for r in connected_components(e, n).collect()}
    assert got == _union_find(edges, all_nodes)


def _newton(X, y, w, l2):
    Xb = np.hstack([np.ones((len(X), 1)), X])
    beta = np.zeros(Xb.shape[1])
    pen = np.diag([0.0] + [2 * l2] * X.shape[1])
    n = w.sum()
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) / n + pen @ beta
        hess = (Xb.T * (w * p * (1 - p))) @ Xb / n + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_outcome_model_matches_direct_newton_solve(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        flags = [float(rnd.random() < p) for p in (0.3, 0.5, 0.2, 0.4, 0.1)]
        z = -0.5 + 1.2 * flags[0] + 0.8 * flags[1] - 0.6 * flags[2] + 0.3 * flags[3]
        label = float(rnd.random() < 1 / (1 + math.exp(-z)))
        rows.append((f"T{i}", *flags, label))
    df = spark.createDataFrame(rows, "transaction_id string, " + ", ".join(f"{c} double" for c in FLAG_COLUMNS)
                               + ", label double")
    coefficients, n = fit_outcome_model(df)
    assert n == 400
    X = np.array([r[1:6] for r in rows])
    y = np.array([r[6] for r in rows])
    want = _newton(X, y, np.ones(len(rows)), 0.01)
    assert coefficients == pytest.approx(list(want), abs=1e-5)
