"""Distributed exact quantiles against a brute-force computation."""

import random

import numpy as np
import pytest

from fraudlens.operators.quantiles import approx_quantiles, exact_quantiles


def _data(seed=1):
    rnd = random.Random(seed)
    rows = []
    # One hot group holds most rows; NULL group keys and NULL values included.
    for _ in range(3000):
        rows.append(("hot", 0, round(rnd.lognormvariate(3, 1.5), 2)))
    for g in ("a", "b", None):
        for _ in range(rnd.randint(1, 40)):
            rows.append((g, 1, rnd.choice([None, 5.0, 5.0, round(rnd.uniform(-10, 10), 2)])))
    rows.append(("single", 1, 42.0))
    rows.append(("nulls", 1, None))
    return rows


def _brute(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    pos = (len(xs) - 1) * p
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@pytest.mark.parametrize("accuracy", [20, 500, 10_000])
def test_exact_matches_brute_force(spark, accuracy):
    rows = _data()
    df = spark.createDataFrame(rows, "g string, k int, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = ["p0", "q1", "med", "q3", "p100"]
    got = {(r.g, r.k): r for r in exact_quantiles(df, ["g", "k"], "x", probs, names,
                                                   accuracy=accuracy).collect()}
    groups = {}
    for g, k, x in rows:
        groups.setdefault((g, k), []).append(x)
    for key, vals in groups.items():
        if all(v is None for v in vals):
            assert key not in got
            continue
        r = got[key]
        assert r.n == sum(v is not None for v in vals)
        for p, name in zip(probs, names):
            assert r[name] == pytest.approx(_brute(vals, p), rel=1e-12, abs=1e-12)


def test_approx_within_rank_bound(spark):
    rows = _data(2)
    df = spark.createDataFrame(rows, "g string, k int, x double")
    out = approx_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    groups = {}
    for g, _, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    for r in out.collect():
        xs = sorted(groups.get(r.g, []))
        if not xs:
            continue
        n = len(xs)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            # Positions are whole numbers: beside the sketch's error the
            # nearest position can sit up to one place from p * n.
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1
