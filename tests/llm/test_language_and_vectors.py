"""Whitening, spelling variants and the language model against plain recomputation."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerscope.llm import exact_spectrum, markov_model, spelling, whitening


# ---- whitening ------------------------------------------------------------------------------

def test_polynomial_and_roots_of_a_known_matrix(spark):
    # Eigenvalues 6, 3, 3 and 0: a repeated one and one without variance.
    vectors = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    matrix = sum(value * np.outer(v, v) for value, v in zip((6, 3, 3, 0), vectors)).tolist()
    polynomial = exact_spectrum.characteristic_polynomial(spark, matrix)      # times 4
    assert polynomial == [0, -24 * 12 * 12, 24 * 12 * 2 + 12 * 12, -48, 1]
    assert [(round(float(r), 12), times) for r, times in exact_spectrum.largest_roots(polynomial, 4)] \
        == [(24, 1), (12, 2)]


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5)) + 3
    table = [(i, row.tolist()) for i, row in enumerate(rows)]
    odd = [(100, None), (101, [1.0, None, 1.0, 1.0, 1.0]), (102, [math.nan] * 5), (103, [math.inf] * 5),
           (0, rows[0].tolist())]
    got = whitening.whiten(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>"),
                           components=4).toPandas()
    whole = np.floor(np.vstack([rows, rows[:1]]) * 64).astype(int)
    n, apart = len(whole), len(whole) * whole - whole.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = np.abs(apart / n @ axes[:, :0:-1] / np.sqrt(values[:0:-1]))
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for component, part in got.groupby("component"):
        part = part.drop_duplicates("vec_id").sort_values("vec_id")
        assert np.allclose(np.abs(part["whitened"]), expected[:60, component - 1], atol=1e-8)
        assert np.allclose(part["explained"], values[-component] / values.sum())
        assert part["deviation"].tolist() == (apart[:60]**2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5])], [(1, None)], [(1, [0.5]), (2, [0.5])]])
def test_without_variance_there_are_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).isEmpty()


def test_entries_beyond_doubles_stay_exact(spark):
    rows = [(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [0.0])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.component for r in got} == {1, 2} and {r.deviation for r in got} == {None}
    assert max(r.identity_error for r in got) < 1e-9


# ---- spelling variants ------------------------------------------------------------------------

def _variants(counts: dict[str, int]) -> dict[str, tuple]:
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    others = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(near, key=lambda v: (-words[v], v)) for w, near in others.items() if near}
    form = {w: v for w, v in form.items() if words[v] >= 10 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word
    return {w: (n, len(others[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("block_words", [2048, 7])
def test_spelling_groups(spark, block_words):
    draw = random.Random(5)
    counts: dict[str, int] = collections.Counter()
    for stem in ("abcdefgh", "aaaaaaaa", "straßenéé", "aaaaaaab"):
        counts[stem] += 400
        for _ in range(60):
            at, letter = draw.randrange(len(stem)), draw.choice("abcé")
            changed = draw.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:],
                                   stem[:at] + letter + stem[at + 1:]])
            counts[changed] += draw.choice([1, 2, 3, 40])
            counts[changed[:-1]] += draw.choice([1, 2])
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int")
    rows = words.select("word", F.explode(F.array_repeat("times", F.col("times"))).alias("n"))
    got = spelling.group_variants(rows.union(spark.createDataFrame([(None, 1)] * 3, "word string, n int")),
                                  block_words=block_words).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == _variants(counts)
    assert len(got) == len({r.word for r in got})


def test_words_of_documents(documents):
    docs = documents((1, "An Überlänge, x-Straßenbahn7HOUSEHOLD"), (2, None), (3, ""), (4, "short ones"))
    assert sorted(r.word for r in spelling.document_words(docs).collect()) == \
        ["household", "straßenbahn", "Überlänge"]
    assert spelling.group_variants(spelling.document_words(docs.limit(0))).isEmpty()


# ---- language model -----------------------------------------------------------------------------

def test_chance_of_a_sequence_sums_over_all_paths(monkeypatch):
    monkeypatch.setattr(markov_model, "SEGMENT", 3)
    draw = np.random.default_rng(1)
    model = markov_model.Model(draw.dirichlet([1, 1]), draw.dirichlet([1, 1], 2),
                               draw.dirichlet([1, 1, 1], 2).T.copy())
    sequences = [draw.integers(0, 3, n).astype(np.uint16) for n in (1, 2, 3, 4, 8)]
    got = markov_model.log_chances(model, np.concatenate(sequences), np.array([len(s) for s in sequences]))
    for sequence, log in zip(sequences, got):
        total = 0.0
        for path in itertools.product((0, 1), repeat=len(sequence)):
            chance = model.start[path[0]]
            for a, b in zip(path, path[1:]):
                chance *= model.steps[a, b]
            total += chance * math.prod(model.symbols[s, k] for s, k in zip(sequence, path))
        assert math.isclose(log, math.log10(total), rel_tol=1e-9)


def _corpus() -> list[tuple[int | None, str | None]]:
    """Texts of two made-up languages whose words never mix."""
    draw = random.Random(3)
    rows: list[tuple[int | None, str | None]] = [(None, "ba be"), (1, None), (2, ""), (3, "Ba  BA\tba"),
                                                 (4, "unheard of"), (5, "ba " * 2000)]
    for i in range(10, 90):
        start = draw.choice("bk")
        rows.append((i, " ".join(start + draw.choice("aeiou") + draw.choice(["", "n", "s"])
                                 for _ in range(draw.randrange(1, 80)))))
    return rows + rows[-2:]


def test_language_model(documents):
    rows = _corpus()
    held = F.coalesce(F.col("doc_id") % 4 == 0, F.lit(False))
    got = markov_model.score_texts(documents(*rows), held, states=2, vocabulary=12).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) + [None]) for i, t in rows]
    counts = collections.Counter(t for i, words in tokens if i is None or i % 4 for t in words)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted((i or 0, i is not None and i % 4 == 0, len(words), sum(counts[t] > 0 for t in words),
                       total, round(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in words), 6))
                      for i, words in tokens)
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens,
                   round(r.base_score, 6)) for r in got) == expected
    unseen = [r for r in got if r.held_out and r.n_known > 10]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + len(unseen)


def test_each_round_explains_the_texts_better(documents):
    encoded = markov_model.encode_texts(
        documents(*_corpus()).withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("held_out", F.lit(False)), np.empty(0, np.uint64))
    share = np.array([0.1, 0.9])
    model, before = markov_model.first_model(share, 2), -math.inf
    rows = [np.frombuffer(r.symbols, np.uint16) for r in encoded.collect()]
    for _ in range(4):
        now = markov_model.log_chances(model, np.concatenate(rows), np.array([len(r) for r in rows])).sum()
        assert now > before - 1
        model, before = markov_model.learn_round(model, encoded, share), now


def test_language_model_without_texts_to_learn_from(documents):
    docs = documents((1, "a b"), (2, None))
    got = markov_model.score_texts(docs, F.lit(True)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in got} == {(0, 0, 0.0)}
    assert all(math.isfinite(r.score) for r in got)
    assert markov_model.score_texts(docs.limit(0), F.lit(False)).isEmpty()
