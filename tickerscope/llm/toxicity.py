"""Toxicity by weak supervision.

Many voters look at a text: themed word lists in four languages, phrase patterns, and
word stems that labelled training documents show to mark toxic ones. A generative model
estimates how often each voter fires on toxic and on clean texts and how far voters
repeat each other, and gives every training text a posterior chance of being toxic. The
annotator who labelled it is one more voter, right most of the time. A linear classifier
learned from texts on these posteriors scores the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.llm.corpus import keep, read_corpus
from tickerscope.llm.labelled import (SAMPLE_ROWS, held_out, logistic_fit, sigmoid,
                                      training_texts)

FOLDS, LEFT_OUT = 4, 2
CUT_SCORE = 0.3

# Words that insult or demean, by theme.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb imbecile imbeciles dimwit fool idiota "
                 "imbécil estúpido estúpida dummkopf idiotin blödmann crétin abruti débile",
    "contempt": "loser losers clown clowns pathetic worthless useless perdedor inútil versager "
                "nichtsnutz minable nul",
    "disgust": "disgusting scum trash garbage vermin filth filthy asqueroso basura escoria "
               "abschaum ekelhaft dreck ordure dégoûtant racaille",
    "profanity": "asshole bastard bastards bitch bullshit crap damn fuck fucking shit mierda puta "
                 "cabrón scheiße arschloch hurensohn merde putain connard salope",
}
# Phrases that threaten or attack the reader, with a part that must occur for each to match.
PATTERNS = {
    "threat": (r"\b(?:kill|hurt|beat|destroy) (?:you|yourself|them all)\b", (" you", " them all")),
    "dismissal": (r"\b(?:shut up|go to hell|get lost|drop dead|nobody (?:likes|wants) you)\b",
                  ("shut up", "go to hell", "get lost", "drop dead", "nobody ")),
    "hatred": (r"\b(?:i|we) (?:hate|despise) (?:you|them|those)\b", (" hate ", " despise ")),
    "masked_profanity": (r"\b(?:f[*@#]+k|s[*@#]+t|b[*@#]+h)\b",
                         ("f*", "f@", "f#", "s*", "s@", "s#", "b*", "b@", "b#")),
}
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(3, 11)
MAX_STEMS = 200
# Least likelihood ratio (G) of a stem: about four documents, all toxic, at a share of 1 in 10.
MIN_EVIDENCE = 16.0


def _stems(word: str) -> Iterator[str]:
    """The word itself, and its beginnings marked with ``*`` for the rest of the word."""
    yield word
    for size in STEM_LENGTHS:
        if len(word) <= size:
            break
        yield word[:size] + "*"


def choose_stems(counts: pd.DataFrame, toxic: int, clean: int,
                 most: int = MAX_STEMS) -> list[str]:
    """Stems over-represented in toxic documents, from ``stem, toxic, clean`` document
    counts: strongest first, the longest of equals."""
    total, a, b = toxic + clean, counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    n = a + b
    with np.errstate(divide="ignore", invalid="ignore"):
        part = [np.where(seen > 0, seen * np.log(seen * total / (n * size)), 0)
                for seen, size in ((a, max(toxic, 1)), (b, max(clean, 1)))]
    strong = counts.assign(evidence=2 * (part[0] + part[1]), length=counts["stem"].str.len())
    strong = strong[(strong["evidence"] >= MIN_EVIDENCE) & (a * clean > 4 * b * toxic)]
    chosen: list[str] = []
    for stem in strong.sort_values(["evidence", "length", "stem"],
                                   ascending=[False, False, True])["stem"]:
        word = stem.rstrip("*")
        # Of a stem, its parts and its extensions, the strongest is enough.
        if not any(c.startswith(word) or c.endswith("*") and word.startswith(c[:-1])
                   for c in chosen):
            chosen.append(stem)
            if len(chosen) == most:
                break
    return chosen


class Voters:
    """Votes of all voters on a text: 1 where one fires, else 0.

    Lists and stems fire on one word. Further voters fire on a second and a third different
    word and on a share of all different words, whichever lists or stems they come from.
    """

    SHARES = (0.01, 0.03, 0.1)

    def __init__(self, stems: list[str]):
        self.patterns = [(re.compile(p), parts) for p, parts in PATTERNS.values()]
        self.repeated = len(LEXICONS) + len(PATTERNS)
        self.words = {w: k for k, theme in enumerate(LEXICONS.values()) for w in theme.split()}
        self.stems: dict[int, dict[str, int]] = {}
        first_stem = self.repeated + 2 + len(self.SHARES)
        for k, stem in enumerate(stems, first_stem):
            if stem.endswith("*"):
                self.stems.setdefault(len(stem) - 1, {})[stem[:-1]] = k
            else:
                self.words.setdefault(stem, k)
        self.count = first_stem + len(stems)

    def __call__(self, text: str | None) -> np.ndarray:
        votes = np.zeros(self.count)
        lowered = (text or "").lower()
        words = set(WORD.findall(lowered))
        hits = words & self.words.keys()
        votes[[self.words[w] for w in hits]] = 1
        for size, stems in self.stems.items():
            begun = [w for w in words if w[:size] in stems and len(w) > size]
            votes[[stems[w[:size]] for w in begun]] = 1
            hits.update(begun)
        votes[self.repeated:self.repeated + 2 + len(self.SHARES)] = [
            len(hits) > 1, len(hits) > 2, *(len(hits) > s * len(words) for s in self.SHARES)]
        for k, (pattern, parts) in enumerate(self.patterns, len(LEXICONS)):
            votes[k] = any(p in lowered for p in parts) and pattern.search(lowered) is not None
        return votes


def label_model(votes: np.ndarray, share: float, steps: int = 50) -> np.ndarray:
    """Posterior chance of being toxic for each row of votes, by expectation maximisation.

    Each voter fires with one chance on toxic rows and another on clean ones. Voters that
    fire together beyond what the class explains share their weight. ``share`` is the
    expected share of toxic rows.
    """
    posterior = np.where(votes.any(axis=1), 0.9, share / 10)
    discount = np.ones(votes.shape[1])
    for step in range(steps):
        chances = []
        for weight in (posterior, 1 - posterior):
            chances.append((weight @ votes + 0.05) / (weight.sum() + 1))
        if step in (5, 15):
            left = votes - np.outer(posterior, chances[0]) - np.outer(1 - posterior, chances[1])
            spread = np.sqrt((left ** 2).mean(axis=0)) + 1e-6
            related = (left / spread).T @ (left / spread) / len(left)
            np.fill_diagonal(related, 0)
            discount = 1 / (1 + np.clip(related, 0, 1).sum(axis=1))
        fires = np.log(chances[0] / chances[1]) * discount
        silent = np.log((1 - chances[0]) / (1 - chances[1])) * discount
        updated = sigmoid(np.log(share / (1 - share)) + votes @ fires + (1 - votes) @ silent)
        if np.abs(updated - posterior).max() < 1e-6 and step > 15:
            break
        posterior = updated
    return posterior


def _count_stems(texts: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """Number of texts that hold each stem (each wanted one, if given)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"]:
                stems = {s for w in set(WORD.findall(text.lower())) for s in _stems(w)}
                found.update(stems if wanted is None else stems & wanted)
            yield pd.DataFrame({"stem": list(found), "docs": list(found.values())})
    return (texts.mapInPandas(count, "stem string, docs long")
            .groupBy("stem").agg(F.sum("docs").alias("docs")))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = FOLDS,
                   left_out: int = LEFT_OUT, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; other columns are ignored.

    Stems and the classifier come from up to ``max_rows`` labelled documents outside the
    left-out fold. Null texts score as empty ones; rows without an id and repeated rows
    are each scored; without labels, word lists and patterns alone decide.
    """
    score = toxicity_scorer(docs, labels, folds, left_out, max_rows)
    return (docs.select("doc_id", held_out(F.col("doc_id"), folds, left_out).alias("held_out"),
                        score(F.col("text").cast("string")).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")))


def toxicity_scorer(docs: DataFrame, labels: DataFrame, folds: int = FOLDS,
                    left_out: int = LEFT_OUT, max_rows: int = SAMPLE_ROWS):
    """A column function from text to the chance, from 0 to 1, that it is toxic."""
    sample = keep(training_texts(docs, labels, "toxic", folds, left_out, max_rows), "labelled")
    # A stem of three toxic documents can't reach the evidence asked for.
    toxic = (_count_stems(sample.where("label = 1")).where("docs > 3").toPandas()
             .rename(columns={"docs": "toxic"}))
    clean = (_count_stems(sample.where("label = 0"), frozenset(toxic["stem"])).toPandas()
             .rename(columns={"docs": "clean"}))
    counted = toxic.merge(clean, on="stem", how="left").fillna({"clean": 0})
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    voters = Voters(choose_stems(counted, sizes.get(1, 0), sizes.get(0, 0)))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.flatnonzero(voters(text)).tolist())
    rows = (sample.select("label", vote("text").alias("votes")).groupBy("label", "votes").count()
            .orderBy("label", "votes").collect())
    fired = [(r["label"], r["votes"]) for r in rows for _ in range(r["count"])]
    # One made-up toxic row on which all voters fire keeps the fit defined without labels.
    labels_seen = np.array([1.0] + [label for label, _ in fired])
    votes = np.zeros((len(labels_seen), voters.count))
    votes[0] = 1
    for k, (_, numbers) in enumerate(fired, 1):
        votes[k, numbers] = 1
    share = min(max((sizes.get(1, 0) + 1) / (sum(sizes.values()) + 10), 0.01), 0.5)
    posterior = label_model(np.column_stack([votes, labels_seen]), share)
    design = np.column_stack([votes, votes.any(axis=1), np.ones(len(votes))])
    weights = logistic_fit(design, posterior, ridge=0.05)
    # Lists and patterns that these texts hardly show still speak for toxicity.
    known = np.arange(voters.count) < voters.repeated
    rare = known & (votes.sum(axis=0) < 4)
    weights[:-2][rare] = np.maximum(weights[:-2][rare], 3.0)
    weights[-1] = min(weights[-1], -2.0)

    def evidence(text: str | None) -> float:
        fired = voters(text)
        return fired @ weights[:-2] + fired.any() * weights[-2] + weights[-1]

    @F.pandas_udf(T.DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(sigmoid(np.array([evidence(text) for text in batch])))
    return score


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, to leave toxic ones out of training data."""
    return score_toxicity(read_corpus(spark, data_dir, "documents"),
                          read_corpus(spark, data_dir, "labels"))
