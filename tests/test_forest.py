"""Laws of the per-symbol forest."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tickerscope.operators import forest as rf
from tickerscope.operators import model as M


def _data(n=300, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, 5))


def test_probabilities_sum_to_one_and_absent_class_is_zero():
    X = _data()
    y = np.where(X[:, 0] > 0, 1, -1)
    p = rf.forest_proba(rf.fit_forest(X, y, 42, "AAA", 30), X)
    assert np.allclose(p.sum(axis=1), 1.0, atol=1e-9)
    assert np.all(p[:, 1] == 0.0)


def test_planted_rule_is_learned_and_noise_is_near_chance():
    X, Xt = _data(400, 1), _data(400, 2)
    def rule(A):
        return np.where(A[:, 3] > 0.4, 1, np.where(A[:, 3] < -0.4, -1, 0))

    trees = rf.fit_forest(X, rule(X), 42, "AAA", 50)
    assert (rf.predict_labels(rf.forest_proba(trees, Xt)) == rule(Xt)).mean() > 0.95
    noise = np.random.default_rng(3).integers(-1, 2, len(X))
    acc = (rf.predict_labels(rf.forest_proba(rf.fit_forest(X, noise, 42, "AAA", 50), Xt))
           == np.random.default_rng(4).integers(-1, 2, len(Xt))).mean()
    assert 0.2 < acc < 0.47


def test_same_seed_same_forest_and_ties_to_lowest_label():
    X = _data()
    y = np.random.default_rng(5).integers(-1, 2, len(X))
    a = rf.fit_forest(X, y, 42, "AAA", 20)
    b = rf.fit_forest(X, y, 42, "AAA", 20)
    assert all(np.array_equal(s.threshold, t.threshold) for s, t in zip(a, b))
    assert list(rf.predict_labels(np.array([[0.4, 0.4, 0.2], [0.2, 0.4, 0.4]]))) == [-1, 0]


def test_same_output_whatever_the_partitioning(spark):
    rng = np.random.default_rng(9)
    rows = []
    for sym in ("AAA", "BBB", "CCC"):
        for i in range(60):
            z = rng.normal(size=5)
            rows.append((sym, dt.datetime(2026, 1, 1) + dt.timedelta(days=i),
                         int(rng.integers(-1, 2)), i >= 48, *map(float, z)))
    schema = "symbol string, bar_date timestamp, label int, is_test boolean, " + \
        ", ".join(f"{z} double" for z in M.Z)
    df = spark.createDataFrame(rows, schema)
    one = {r["symbol"]: r for r in M.fit_and_score(df.repartition(1), 20).collect()}
    many = {r["symbol"]: r for r in M.fit_and_score(df.repartition(7, "bar_date"), 20).collect()}
    assert one == many
    for r in one.values():
        assert abs(r["p_buy"] + r["p_sell"] + r["p_hold"] - 1) < 1e-9
        assert r["test_rows"] == 12 and r["train_rows"] == 48


def test_growing_sorts_rows_once(monkeypatch):
    """A level moves the rows of split nodes in order, so only the nodes' own draws are sorted there."""
    sort, sizes = np.argsort, []

    def counted(a, *args, **kwargs):
        sizes.append(np.size(a))
        return sort(a, *args, **kwargs)

    X = _data()
    y = np.random.default_rng(5).integers(-1, 2, len(X))
    monkeypatch.setattr(np, "argsort", counted)
    trees = rf.fit_forest(X, y, 42, "AAA", 20)
    nodes = sum(len(t.feature) for t in trees)
    assert sum(sizes) <= X.size + (X.shape[1] + 1) * nodes


def test_a_seed_keeps_its_forest():
    """Stored signals can be had again: the same rows and seed give these trees."""
    X = _data().round(1)
    y = np.random.default_rng(5).integers(-1, 2, len(X))
    trees = rf.fit_forest(X, y, 42, "AAA", 20)
    assert sum(len(t.feature) for t in trees) == 3920
    assert np.isclose(sum(t.threshold.sum() for t in trees), -33.4)
    assert np.allclose(rf.forest_proba(trees, _data(4, 1))[:, 2], [0.4, 0.15, 0.15, 0.5])
