"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tickerscope.llm.mixing import mix_sources


def test_near_copies_of_four_fifths_are_dropped(spark, documents):
    words = [f"w{k}" for k in range(104)]
    # The edited text shares 89 of 111 five-word shingles with the first, the other 75 of 125.
    edited = ["x" if k in (30, 60, 103) else w for k, w in enumerate(words)]
    other = ["x" if k % 20 == 10 else w for k, w in enumerate(words)]
    docs = documents((1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(other)),
                     (None, " ".join(words)), (5, None))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, None, 5}


def test_mix_takes_rows_without_and_with_repeated_ids(spark):
    rows = [(None, f"n{k} " * 10, "a", k) for k in range(40)]
    rows += [(7, f"r{k} " * (k + 1), "b", k) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    expected = {r.source: round(r.target) for r in mix_sources(docs).collect()}
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == [*docs.columns, "taken"]
    got = mixed.collect()
    assert {s: sum(r.taken for r in got if r.source == s) for s in "ab"} == expected
    assert len({(r.source, r["size"]) for r in got}) == len(got)
    assert {tuple(r)[:4] for r in got} <= set(rows)
