"""Operations that compare documents, against brute force on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerscope.llm import (decontamination, mixing, near_duplicates, quality, substring_dedup,
                             toxicity, vector_search)


def _texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Random texts with copies, edited copies, shared passages and runs of one word."""
    draw = random.Random(seed)
    def words(n):
        return [draw.choice("abcdefghij") + draw.choice("klmnop") for _ in range(n)]
    passage, base = words(30), words(120)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \n "), (4, "one two"),
                                                 (5, "one two"), (None, " ".join(base))]
    for i in range(10, 40):
        text = list(base) if i % 3 == 0 else words(40) + passage + words(i)
        for _ in range(i % 4):
            text[draw.randrange(len(text))] = "edited"
        rows.append((i, " ".join(text)))
    rows += [(50, "the " * 40), (51, "the " * 20 + "end"), (52, rows[-1][1])]
    return rows


def test_repeated_windows_are_removed(documents):
    rows = _texts()
    first, expected = {}, {}
    for i, text in sorted((r for r in rows if r[0] is not None)):
        words = (text or "").split()
        covered = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                covered[k:k + 13] = [True] * 13
        expected[i] = (len(words), sum(covered),
                       " ".join(w for w, c in zip(words, covered) if not c))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in substring_dedup.remove_repeats(documents(*rows)).collect()}
    assert got.pop(None) == (120, 0, dict((i, t) for i, t in rows if i is None)[None])
    assert got == expected
    assert substring_dedup.remove_repeats(documents((1, "a")).limit(0)).isEmpty()


def test_repeated_long_row_keeps_its_words(documents):
    text = " ".join(f"word{k}" for k in range(30_000))     # longer than a slice
    docs = documents((7, text), (7, text)).coalesce(1)
    got = substring_dedup.remove_repeats(docs).collect()
    assert [(r.doc_id, r.n_words, r.n_removed) for r in got] == [(7, 30_000, 0)] * 2


def test_rows_of_one_id_lose_only_what_others_hold(documents):
    def words(name, n=20):
        return " ".join(f"{name}{k}" for k in range(n))
    a, b = words("a"), words("b")
    docs = documents((3, a), (7, a), (7, b), (7, f"{b} {a}"), (8, b), (8, None), (8, "b0 b1"), (9, a), (9, a))
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text)
                 for r in substring_dedup.remove_repeats(docs).collect())
    assert got == sorted([(3, 20, 0, a), (7, 20, 20, ""), (7, 20, 0, b), (7, 40, 20, b), (8, 20, 20, ""),
                          (8, 0, 0, ""), (8, 2, 0, "b0 b1"), (9, 20, 20, ""), (9, 20, 20, "")])


def _form_letters(seed: int = 2) -> list[tuple[int, str]]:
    """Copies of two long forms with a few words filled in, so that most shingles are common
    and many pairs lie near the limit of similarity."""
    draw, rows = random.Random(seed), []
    for i in range(1, 161):
        text = [f"form{i % 2}word{k}" for k in range(150)]
        for _ in range(draw.randrange(8)):
            text[draw.randrange(150)] = draw.choice("abcdefghijklmnopqrstuvwxyz") * (1 + i % 3)
        rows.append((i, " ".join(text[draw.randrange(12):150 - draw.randrange(12)])))
    return rows + [(None, rows[0][1])]


@pytest.mark.parametrize("rows", [_texts(), _form_letters()])
def test_near_duplicate_groups(documents, rows):
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").split())
            else set() for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = {i: min(group[a], group[b]) if g in (group[a], group[b]) else g
                         for i, g in group.items()}
    for block in (512, 3):
        found = near_duplicates.link_near_duplicates(documents(*rows), block=block).collect()
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
        assert got.pop(None)[1] is None
        assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.link_near_duplicates(documents((1, "a")).limit(0)).isEmpty()


def test_a_common_shingle_makes_no_neighbourhood(spark):
    common = 10_000
    alone = [(i, [i, i + 1000, common], 3, 2) for i in range(300)]
    pairs = [(i, [i // 2 + 2000, i // 2 + 3000, common], 3, 2) for i in range(300, 400)]
    docs = spark.createDataFrame(alone + pairs, "doc_id long, shingles array<long>, upto int, matches int")
    near = near_duplicates.neighbourhoods(docs).groupBy("near").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    assert sorted(r.ids for r in near.collect()) == [[i, i + 1] for i in range(300, 400, 2)]


def test_benchmark_passages(spark, documents):
    item = " ".join(f"w{k}" for k in range(40))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)],
                                      "item_id long, text string")
    docs = documents((1, "x y z " + item.upper() + " end"), (2, item.replace("w5 ", "v ")),
                     (3, " ".join(item.split()[:20])), (4, None), (5, ""), (None, item))
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 1.0)]


def test_edited_benchmark_passages_near_the_limit(spark, documents):
    draw = random.Random(8)
    items = [[f"{chr(97 + k)}{draw.randrange(500)}" for _ in range(draw.randrange(60, 160))] for k in range(12)]
    rows = []
    for i in range(120):
        text = list(items[i % 12])
        for at in draw.sample(range(len(text)), i % 5):
            text[at] = "edited"
        rows.append((i, ["before"] * (i % 9) + text + ["after"] * 3))

    def shingles(words: list[str]) -> Counter:
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    expected = {}
    for i, words in rows:
        for k, item in enumerate(items):
            for start in range(len(words) - len(item) + 1):
                a, b = shingles(words[start:start + len(item)]), shingles(item)
                similarity = (a & b).total() / (a | b).total()
                if similarity >= 0.8:
                    expected[i, k] = max(expected.get((i, k), 0), similarity)
    assert sum(s < 0.87 for s in expected.values()) > 10 and len(expected) < len(rows)
    found = decontamination.find_benchmark_passages(
        documents(*((i, " ".join(words)) for i, words in rows)),
        spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert {k: round(v, 9) for k, v in got.items()} == {k: round(v, 9) for k, v in expected.items()}
    assert decontamination.find_benchmark_passages(documents((1, "a")).limit(0), spark.createDataFrame(
        [(1, "a b c d e f")], "item_id long, text string")).isEmpty()


def test_vector_search_is_exact(spark):
    draw = np.random.default_rng(0)
    rows = [(i, draw.normal(size=8).round(1).tolist()) for i in range(300)] + [
        (300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [1.0] * 8), (304, [1.0] * 8)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vector_search.nearest_vectors(vectors, F.col("vec_id") % 50 == 3, tree_rows=70, query_rows=3)
    whole = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert not {300, 301, 302} & whole.keys()
    expected = {(q, rank, i, int(whole[q] @ whole[i])) for q in whole if q % 50 == 3
                for rank, i in enumerate(sorted((i for i in whole if i != q),
                                                key=lambda i: (-int(whole[q] @ whole[i]), i))[:5], 1)}
    assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("longest", [3, 2**40])
def test_queries_go_down_a_tree_together(longest):
    """Equal scores, repeated ids, and products beyond the whole numbers that floats hold."""
    draw = np.random.default_rng(4)
    vectors, ids = draw.integers(-3, 4, (900, 4)), draw.integers(0, 700, 900)
    vectors[5] = longest
    vectors[6] = longest - 1
    asked = np.arange(0, 900, 3)
    rows, queries = vector_search._as_floats(vectors, vectors[asked])
    got = vector_search.MTree(ids, rows).search(ids[asked], queries, 5)
    expected = Counter((int(ids[q]), int(i), -int(least)) for q in asked for least, i in sorted(
        (-int(score), int(i)) for score, i in zip(vectors @ vectors[q], ids) if i != ids[q])[:5])
    assert Counter(got.itertuples(index=False, name=None)) == expected


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, "w " * (i % 7), "abc"[i % 3] if i % 20 else None) for i in range(300)]
    rows += [(1000, "w " * 3, "ab"), (1001, None, "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    by_source: dict = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        by_source.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert by_source["ab"] == [9.0, 9]
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    assert abs(sum(t for t, _ in by_source.values()) - sum(r["size"] for r in got)) < 1e-6
    assert sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str) == sorted(map(tuple, got), key=str)


def test_classifiers_learn_planted_rules(documents, labels):
    draw = random.Random(3)
    rows, marks = [(1000, None), (1001, "")], [(1002, 1, None)]
    for i in range(400):
        words = [draw.choice("abcdefgh") * draw.randint(1, 6) for _ in range(60)]
        if toxic := i % 5 == 0:                    # a made-up insult
            words[7:9] = ["zorkish", "zorkly"]
        if poor := i % 7 == 0:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words)))
        marks.append((i, int(not poor), int(toxic)))
    docs, truth = documents(*rows), labels(*marks)
    for scored, column in ((quality.score_quality(docs, truth), 1), (toxicity.score_toxicity(docs, truth), 2)):
        got = {r.doc_id: r for r in scored.collect()}
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
        held = [m for m in marks if m[0] in got and got[m[0]].held_out and m[column] is not None]
        assert np.mean([got[m[0]].predicted == m[column] for m in held]) > 0.95
    assert toxicity.score_toxicity(documents((1, "you idiot"), (2, "fine")), truth.limit(0)) \
        .orderBy("doc_id").toPandas()["predicted"].tolist() == [1, 0]


def test_quality_without_labelled_rows(documents, labels):
    docs = documents((1, "some words"), (2, None))
    for given in (labels((1, None, 0)).limit(0), labels((9, 1, 0)), labels((1, None, 0))):
        assert {r.score for r in quality.score_quality(docs, given).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), labels((1, None, 0))).isEmpty()
