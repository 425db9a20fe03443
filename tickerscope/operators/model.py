"""One random forest per symbol, fitted and scored on Spark.

Each symbol's forest answers a different question (MA5, MA20 and MACD are in price
units), so forests are fitted per symbol: ``groupBy("symbol").applyInPandas`` sends a
symbol's standardised rows (two years of bars, a few hundred rows) to one Python
worker, and symbols spread across the cluster. Only the five z-scores, the label and
the split flag cross to Python.

- :func:`fit_and_score` fits on train rows and, in the same pass, scores the symbol's
  test rows (holdout accuracy) and its last labelled row (the signal).
- :func:`fit_forests` stores the trees as a table, one row per (symbol, tree).
- :func:`predict_forests` scores rows with stored trees, cogrouped by symbol.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.functions import rules
from tickerscope.functions.text import round2
from tickerscope.operators import forest as rf
from tickerscope.operators.training import FEATURES

Z = [f"z_{c}" for c in FEATURES]
N_TREES = 100
SEED = 42
MAX_FEATURES = 2

SCORE_SCHEMA = ("symbol string, feature_date date, train_rows int, test_rows int, "
                "correct int, p_buy double, p_sell double, p_hold double, predicted int")

MODEL_SCHEMA = ("symbol string, tree_id int, feature array<int>, threshold array<double>, "
                "left array<int>, right array<int>, p_sell array<double>, "
                "p_hold array<double>, p_buy array<double>")


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values("bar_date", kind="stable").reset_index(drop=True)


def _fit_and_score(pdf: pd.DataFrame, n_trees: int, seed: int) -> pd.DataFrame:
    """One symbol's forest from its train rows, and what it says about the other rows."""
    pdf = _sorted(pdf)
    symbol = str(pdf["symbol"].iloc[0])
    X = pdf[Z].to_numpy(dtype="float64")
    y = pdf["label"].to_numpy(dtype=np.int64)
    test = pdf["is_test"].to_numpy(dtype=bool)
    trees = rf.fit_forest(X[~test], y[~test], seed, symbol, n_trees, MAX_FEATURES)
    proba = rf.forest_proba(trees, X[test])
    predicted = rf.predict_labels(proba)
    correct = int((predicted == y[test]).sum())
    last = proba[-1] if test[-1] else rf.forest_proba(trees, X[-1:])[0]
    return pd.DataFrame({
        "symbol": [symbol], "feature_date": [pdf["bar_date"].iloc[-1]],
        "train_rows": [int((~test).sum())], "test_rows": [int(test.sum())],
        "correct": [correct], "p_buy": [last[2]], "p_sell": [last[0]],
        "p_hold": [last[1]], "predicted": [int(rf.predict_labels(last[None, :])[0])]})


def fit_and_score(standardized: DataFrame, n_trees: int = N_TREES, seed: int = SEED) -> DataFrame:
    """Per symbol: probabilities of its last labelled row and holdout counts.

    Input: rows of :func:`tickerscope.operators.training.standardize` (z-scores, label,
    is_test). The forest sees train rows only.
    """
    cols = ["symbol", "bar_date", "label", "is_test", *Z]
    return standardized.select(*cols).groupBy("symbol").applyInPandas(
        lambda pdf: _fit_and_score(pdf, n_trees, seed), SCORE_SCHEMA)


def fit_and_score_each(standardized: DataFrame, n_trees: int = N_TREES, seed: int = SEED) -> DataFrame:
    """:func:`fit_and_score` for several dates at once: ``symbol`` is a struct of ``symbol`` and
    ``as_of``, and each pair gets the forest that its rows alone would give."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_and_score(pdf, n_trees, seed).assign(as_of=pdf["as_of"].iloc[0])

    rows = standardized.select(F.col("symbol").alias("_key"), "symbol.symbol", "symbol.as_of",
                               "bar_date", "label", "is_test", *Z)
    return rows.groupBy("_key").applyInPandas(run, f"{SCORE_SCHEMA}, as_of date")


def feature_importance(standardized: DataFrame, n_trees: int = N_TREES, seed: int = SEED,
                       repeats: int = 10) -> DataFrame:
    """How much holdout accuracy a symbol's forest loses when one feature is shuffled.

    The forest is that of :func:`fit_and_score`. Each repeat puts the feature's values in random
    order among the symbol's test rows and leaves all else alone; the draw depends on the seed,
    the symbol and the feature only.
    """
    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        symbol = str(pdf["symbol"].iloc[0])
        X, y = pdf[Z].to_numpy(dtype="float64"), pdf["label"].to_numpy(dtype=np.int64)
        test = pdf["is_test"].to_numpy(dtype=bool)
        trees = rf.fit_forest(X[~test], y[~test], seed, symbol, n_trees, MAX_FEATURES)
        rows, labels = X[test], y[test]
        draw = rf.symbol_rng(seed, symbol)
        shuffled = np.tile(rows, (len(Z) * repeats + 1, 1, 1))     # the first copy stays as it is
        for k in range(len(Z) * repeats):
            shuffled[k + 1, :, k // repeats] = draw.permutation(rows[:, k // repeats])
        predicted = rf.predict_labels(rf.forest_proba(trees, shuffled.reshape(-1, len(Z))))
        right = (predicted.reshape(-1, len(rows)) == labels).sum(axis=1)
        accuracy = right[0] / len(rows)
        after = right[1:].reshape(len(Z), repeats).sum(axis=1) / (repeats * len(rows))
        out = pd.DataFrame({"symbol": symbol, "feature": FEATURES, "test_rows": len(rows),
                            "accuracy": accuracy, "shuffled_accuracy": after, "importance": accuracy - after})
        out = out.sort_values(["importance", "feature"], ascending=[False, True])
        return out.assign(importance_rank=np.arange(1, len(Z) + 1))

    cols = ["symbol", "bar_date", "label", "is_test", *Z]
    return standardized.select(*cols).groupBy("symbol").applyInPandas(
        per_symbol, "symbol string, feature string, test_rows int, accuracy double, "
                    "shuffled_accuracy double, importance double, importance_rank int")


def fit_forests(standardized: DataFrame, n_trees: int = N_TREES, seed: int = SEED) -> DataFrame:
    """The fitted trees as node arrays, one row per (symbol, tree_id)."""
    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        pdf = pdf[~pdf["is_test"].astype(bool)]
        symbol = str(pdf["symbol"].iloc[0])
        trees = rf.fit_forest(pdf[Z].to_numpy(dtype="float64"),
                              pdf["label"].to_numpy(dtype=np.int64), seed, symbol, n_trees,
                              MAX_FEATURES)
        return pd.DataFrame({
            "symbol": symbol, "tree_id": np.arange(len(trees), dtype=np.int32),
            "feature": [t.feature for t in trees], "threshold": [t.threshold for t in trees],
            "left": [t.left for t in trees], "right": [t.right for t in trees],
            "p_sell": [t.value[:, 0] for t in trees], "p_hold": [t.value[:, 1] for t in trees],
            "p_buy": [t.value[:, 2] for t in trees]})

    cols = ["symbol", "bar_date", "label", "is_test", *Z]
    return standardized.select(*cols).groupBy("symbol").applyInPandas(per_symbol, MODEL_SCHEMA)


def predict_forests(models: DataFrame, rows: DataFrame, key: str = "bar_date",
                    keep: list[str] | None = None) -> DataFrame:
    """Class probabilities and predicted label for ``rows`` (symbol, key, z-scores).

    Rows of symbols without a stored forest are dropped; ``keep`` names columns to carry along.
    """
    kept = [key, *(keep or [])]
    types = dict(rows.dtypes)
    schema = ", ".join(["symbol string", *(f"{c} {types[c]}" for c in kept),
                        "p_buy double, p_sell double, p_hold double, predicted int"])

    def per_symbol(trees_pdf: pd.DataFrame, rows_pdf: pd.DataFrame) -> pd.DataFrame:
        if trees_pdf.empty or rows_pdf.empty:
            return pd.DataFrame(columns=["symbol", *kept, "p_buy", "p_sell", "p_hold",
                                         "predicted"])
        trees_pdf = trees_pdf.sort_values("tree_id")
        trees = [rf.Tree(np.asarray(r.feature, dtype=np.int64),
                         np.asarray(r.threshold, dtype="float64"),
                         np.asarray(r.left, dtype=np.int64), np.asarray(r.right, dtype=np.int64),
                         np.column_stack([r.p_sell, r.p_hold, r.p_buy]))
                 for r in trees_pdf.itertuples(index=False)]
        proba = rf.forest_proba(trees, rows_pdf[Z].to_numpy(dtype="float64"))
        return pd.DataFrame({
            "symbol": rows_pdf["symbol"].to_numpy(), **{c: rows_pdf[c].to_numpy() for c in kept},
            "p_buy": proba[:, 2], "p_sell": proba[:, 0], "p_hold": proba[:, 1],
            "predicted": rf.predict_labels(proba).astype(np.int32)})

    return (models.groupBy("symbol")
            .cogroup(rows.select("symbol", *kept, *Z).groupBy("symbol"))
            .applyInPandas(per_symbol, schema))


def signals(scored: DataFrame, threshold: float = rules.SIGNAL_THRESHOLD,
            keep: list[str] | None = None) -> DataFrame:
    """BUY / SELL / HOLD with confidence, holdout accuracy (%) and the strategy text.

    ``keep`` names further columns of ``scored`` to carry along."""
    sig = rules.decide_signal("p_buy", "p_sell", threshold)
    out = (scored.withColumn("signal", sig)
           .withColumn("confidence", round2(rules.signal_confidence(
               "signal", "p_buy", "p_sell", "p_hold")))
           .withColumn("accuracy", round2(F.col("correct") / F.col("test_rows") * F.lit(100.0))))
    strategy = F.concat(F.col("signal"), F.lit(" signal generated (confidence: "),
                        F.col("confidence").cast("string"), F.lit("%)"))
    return out.withColumn("strategy", strategy).select(
        "symbol", "feature_date", "train_rows", "test_rows", "p_buy", "p_sell", "p_hold",
        "signal", "confidence", "accuracy", "strategy", *(keep or []))


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    acc = F.col("correct") / F.col("test_rows")
    return scored.select("symbol", "test_rows", "correct", acc.alias("accuracy"),
                         round2(acc * F.lit(100.0)).alias("accuracy_pct"))
