"""A hidden Markov language model: learned from the corpus, scoring every text exactly.

A text is a sequence of words and one end. Every token is drawn by one of a few latent
states, which follow one another as a Markov chain. Baum-Welch finds them: tasks compute
expected counts over their texts, Spark adds them up, and the driver turns the sums into the
next model, whose size is fixed by the number of states and the vocabulary.

States tell frequent words apart. The others share one symbol, and each of their tokens also
costs its share among them, which no state changes. Their counts, as many as the corpus has
words, are joined to the texts and never leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.corpus import keep, read_corpus
from tickerscope.llm.labelled import held_out
from tickerscope.llm.words import split_words, text_slices

STATES = 8
ROUNDS = 8
VOCABULARY = 1 << 15        # frequent words; symbols are stored in 16 bits
FOLDS, LEFT_OUT = 7, 2
# Weight of the whole corpus' word frequencies in each state, in tokens.
PRIOR_TOKENS = 3000.0
SEGMENT = 512
END, RARE, WORDS = 0, 1, 2  # symbols; frequent words follow from WORDS on
_BATCH_TOKENS = 1 << 19
_MOST_COUNTS = 1 << 20


class Model(NamedTuple):
    """Chances of the first state, of the next one, and of every symbol in each state."""

    start: np.ndarray
    steps: np.ndarray
    symbols: np.ndarray     # a row for each symbol


# ---- words --------------------------------------------------------------------------------

def token_counts(texts: DataFrame) -> DataFrame:
    """``word, count`` of all texts: words in small letters (A to Z only), named by a 64-bit
    hash. Every task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def rows() -> pa.RecordBatch:
            words, at = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([times for _, times in parts]), len(words))
            parts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))],
                names=["word", "count"])
        for batch in batches:
            column = batch.column(0)
            for start, stop in text_slices(column):
                parts.append(np.unique(split_words(column.slice(start, stop - start), True).hashes,
                                       return_counts=True))
                if sum(len(w) for w, _ in parts) > _MOST_COUNTS:
                    yield rows()
        if parts:
            yield rows()
    return (texts.select("text").mapInArrow(run, "word long, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def _most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` words with the highest counts. How many words reach each of a few levels
    tells which ones can be among them, so that only those meet for sorting."""
    level = F.floor(F.log2("count") * 8)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    reached, least = 0, 0
    for least, words in levels:
        reached += words
        if reached >= most:
            break
    return counts.where(level >= least).orderBy(F.desc("count"), "word").limit(most).toPandas()


def encode_texts(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Adds ``symbols`` (16 bits a token, the end last) and ``rare``, the distinct other words
    of each text with their number. ``frequent`` holds the hashes of symbols from WORDS on."""
    order = np.argsort(frequent)
    ordered = frequent[order]

    def encoded(column: pa.Array) -> tuple[list[bytes], pa.Array]:
        words = split_words(column, True)
        symbols = np.full(len(words.hashes), RARE, dtype=np.uint16)
        if len(ordered):
            at = np.minimum(np.searchsorted(ordered, words.hashes), len(ordered) - 1)
            known = ordered[at] == words.hashes
            symbols[known] = (order[at[known]] + WORDS).astype(np.uint16)
        end = np.uint16(END).tobytes()
        packed = [symbols[a:b].tobytes() + end for a, b in zip(words.first, words.first[1:])]
        owner = np.repeat(np.arange(len(column)), np.diff(words.first))[symbols == RARE]
        hashes = words.hashes[symbols == RARE]
        order_ = np.lexsort((hashes, owner))
        owner, hashes = owner[order_], hashes[order_]
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        first = np.flatnonzero(new)
        ends = np.searchsorted(owner[first], np.arange(len(column) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays(
            [pa.array(hashes[first].view(np.int64)), pa.array(np.diff(np.append(first, len(owner))))],
            names=["word", "times"])
        return packed, pa.ListArray.from_arrays(pa.array(ends), pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                packed, rare = encoded(part.column(2))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(packed, pa.binary()), rare],
                    names=["doc_id", "held_out", "symbols", "rare"])
    return texts.select("doc_id", "held_out", "text").mapInArrow(
        run, "doc_id long, held_out boolean, symbols binary, rare array<struct<word:long,times:long>>")


# ---- the model ----------------------------------------------------------------------------

class _Segments(NamedTuple):
    """Pieces of texts side by side, the longest first: one row for each position."""

    symbols: np.ndarray
    active: np.ndarray      # how many pieces reach each position
    order: np.ndarray


def _of_like_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Indexes of pieces whose lengths differ by less than half, so that padding stays small."""
    size = np.ceil(np.log2(lengths))
    for value in np.unique(size):
        yield np.flatnonzero(size == value)


def _side_by_side(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> _Segments:
    order = np.argsort(-lengths, kind="stable")
    position = np.arange(lengths.max(initial=0))
    at = np.minimum(starts[order] + position[:, None], len(symbols) - 1)
    return _Segments(symbols[at], np.searchsorted(-lengths[order], -position, side="left"), order)


def _cut(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and owners of the pieces of consecutive texts."""
    pieces = -(-lengths // SEGMENT)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
    return ((np.cumsum(lengths) - lengths)[owner] + offset,
            np.minimum(lengths[owner] - offset, SEGMENT), owner)


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, steps and symbols of each state over consecutive texts.

    Later pieces of a long text begin in a state drawn as often as the chain visits it.
    """
    starts, lengths, owner = _cut(lengths)
    is_first = np.append(True, owner[1:] != owner[:-1])
    parts = [_piece_counts(model, _side_by_side(symbols, starts[own], lengths[own]), is_first[own])
             for own in _of_like_length(lengths)]
    return tuple(sum(part) for part in zip(*parts))


def _piece_counts(model: Model, pieces: _Segments, is_first: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_first = is_first[pieces.order]
    visits = np.linalg.matrix_power(model.steps, 64).mean(axis=0).astype(np.float32)
    # Half the precision is enough for counts, and every position is scaled anew.
    model = Model(*(part.astype(np.float32) for part in model))
    # Position, state, piece: the pieces, of which there are most, lie side by side in memory.
    chance = np.ascontiguousarray(model.symbols[pieces.symbols].transpose(0, 2, 1))
    forward, scale = np.zeros_like(chance), np.ones((len(chance), len(is_first)), np.float32)
    for t, b in enumerate(pieces.active):
        before = model.steps.T @ forward[t - 1, :, :b] if t else \
            np.where(is_first, model.start[:, None], visits[:, None])
        now = before * chance[t, :, :b]
        scale[t, :b] = now.sum(axis=0)
        forward[t, :, :b] = now / scale[t, :b]
    backward = np.ones(chance.shape[1:], np.float32)
    steps = np.zeros(model.steps.shape)
    for t in range(len(pieces.active) - 1, -1, -1):
        b = pieces.active[t]
        after = chance[t, :, :b] * backward[:, :b] / scale[t, :b]
        forward[t, :, :b] *= backward[:, :b]        # now each state's chance given the whole piece
        if t:
            # The position before still holds its forward chances.
            steps += forward[t - 1, :, :b] @ after.T
            backward[:, :b] = model.steps @ after
    inside = np.arange(len(is_first)) < pieces.active[:, None]
    seen = pieces.symbols[inside]
    emitted = np.stack([np.bincount(seen, forward[:, k][inside], len(model.symbols))
                        for k in range(len(model.start))], axis=1)
    return forward[0][:, is_first].sum(axis=1, dtype=float), steps * model.steps, emitted


def _transfer(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
              start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward recursion from each row of ``start``: last chances and log10 scales."""
    state, logs = np.empty((len(starts), *start.shape)), np.empty(len(starts))
    for own in _of_like_length(lengths):
        pieces = _side_by_side(symbols, starts[own], lengths[own])
        own = own[pieces.order]
        state[own], logs[own] = _run_forward(model, pieces, start)
    return state, logs


def _run_forward(model: Model, pieces: _Segments, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    b, (rows, states) = len(pieces.order), start.shape
    state, logs = np.empty((b, rows, states)), np.zeros(b)
    for t, b in enumerate(pieces.active):
        before = (state[:b].reshape(-1, states) @ model.steps).reshape(b, rows, states) if t else start
        now = before * model.symbols[pieces.symbols[t, :b]][:, None]
        scale = now.sum(axis=(1, 2))
        state[:b] = now / scale[:, None, None]
        logs[:b] += np.log10(scale)
    return state, logs


def log_chances(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 of the exact chance of each of some consecutive symbol sequences.

    Pieces of long sequences are worked on at the same time: a later piece starts from every
    state at once, and the pieces' results are multiplied in order.
    """
    starts, sizes, owner = _cut(lengths)
    first = np.append(True, owner[1:] != owner[:-1])
    state, logs = _transfer(model, symbols, starts[first], sizes[first], model.start[None])
    state = state[:, 0]
    if not first.all():
        later = ~first
        moves, scales = _transfer(model, symbols, starts[later], sizes[later], model.steps)
        for at, move, scale in zip(owner[later], moves, scales):
            now = state[at] @ move
            total = now.sum()
            state[at] = now / total
            logs[at] += scale + np.log10(total)
    return logs


def _token_batches(column_batches: Iterator[pa.RecordBatch], at: int) \
        -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of batches with their symbols joined and the number of symbols of each row."""
    for batch in column_batches:
        packed = batch.column(at)
        ends = np.cumsum([len(p.as_buffer()) // 2 for p in packed])
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + _BATCH_TOKENS, side="right")), start + 1)
            symbols = np.frombuffer(b"".join(p.as_py() for p in packed[start:stop]), dtype=np.uint16)
            yield batch.slice(start, stop - start), symbols, np.diff(ends[start:stop], prepend=before)
            start = stop


def first_model(share: np.ndarray, states: int) -> Model:
    """States that last and prefer words at random, for the first round to tell apart."""
    draw = np.random.default_rng(7)
    symbols = share[:, None] * draw.gamma(0.5, size=(len(share), states)) + 1e-3 * share[:, None]
    symbols[:WORDS] = share[:WORDS, None]
    steps = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    return Model(np.full(states, 1 / states), steps, symbols / symbols.sum(axis=0))


def learn_round(model: Model, encoded: DataFrame, share: np.ndarray) -> Model:
    """One round of Baum-Welch over all texts of ``encoded``."""
    states = len(model.start)
    names = [f"state{k}" for k in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows: the first state, each state's next one, then every symbol.
        total = np.zeros((1 + states + len(model.symbols), states))
        for _, symbols, lengths in _token_batches(batches, 0):
            total += np.vstack(expected_counts(model, symbols, lengths))
        rows = np.flatnonzero(total.sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, total[rows].T.copy())],
                                         names=["at", *names])
    schema = ", ".join(["at long", *(f"{name} double" for name in names)])
    sums = (encoded.select("symbols").mapInArrow(run, schema)
            .groupBy("at").agg(*(F.sum(name).alias(name) for name in names)).toPandas())
    total = np.zeros((1 + states + len(model.symbols), states))
    total[sums["at"].to_numpy(dtype=np.int64)] = sums[names].to_numpy()
    start, steps, symbols = total[0] + 1, total[1:1 + states] + 1, total[1 + states:]
    symbols = symbols + PRIOR_TOKENS * share[:, None]
    return Model(start / start.sum(), steps / steps.sum(axis=1, keepdims=True),
                 symbols / symbols.sum(axis=0))


def score_texts(docs: DataFrame, is_held_out: Column, states: int = STATES, rounds: int = ROUNDS,
                vocabulary: int = VOCABULARY) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts not held out.

    Takes ``doc_id`` and ``text``; other columns are ignored, repeated rows all count, and a
    null text is an empty one, of which the end remains. Returns ``doc_id, held_out, n_tokens,
    n_known`` (tokens that the learned texts hold), ``train_tokens``, ``base_score`` (tokens
    drawn one by one, each count raised by one) and ``score`` (the hidden Markov model). All
    words that no learned text holds count as one unknown word.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out.alias("held_out"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = keep(token_counts(texts.where("not held_out")), "token-counts")
    sums = counts.agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).first()
    ends = texts.where("not held_out").count()
    tokens, words = (sums["tokens"] or 0) + ends, sums["words"] + (ends > 0)
    top = _most_frequent(counts, vocabulary)
    frequent = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    known = np.concatenate([[ends], top["count"].to_numpy(dtype=np.int64)])
    # Other words and the unknown one have what is left of all raised counts.
    rare = tokens + words + 1 - int((known + 1).sum()) + (ends == 0)
    weight = np.concatenate([[ends + 1, rare], known[1:] + 1]).astype(float)
    share = weight / weight.sum()

    encoded = keep(encode_texts(texts, frequent).withColumn("row", F.monotonically_increasing_id()),
                   "encoded-texts")
    model = first_model(share, states)
    for _ in range(rounds if ends else 0):
        model = learn_round(model, encoded.where("not held_out"), share)

    raised = np.log10(weight)
    raised[RARE] = 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, symbols, lengths in _token_batches(batches, 3):
            first = np.cumsum(lengths) - lengths
            others = np.add.reduceat(symbols == RARE, first, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array(lengths), pa.array(others),
                 pa.array(np.add.reduceat(raised[symbols], first)),
                 pa.array(log_chances(model, symbols, lengths))],
                names=["row", "doc_id", "held_out", "n_tokens", "others", "raised", "chance"])
    scored = encoded.select("row", "doc_id", "held_out", "symbols").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, others long, raised double, "
             "chance double")
    # No rare word has more than a small share of all tokens, so this join has no hot key.
    looked_up = (encoded.select("row", F.inline("rare")).join(counts, "word", "left")
                 .groupBy("row").agg(
                     F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_raised"),
                     F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known")))
    rare_raised = F.coalesce("rare_raised", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.col("others") - F.lit(int(ends == 0))
         + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("raised") + rare_raised - F.col("n_tokens") * F.log10(F.lit(float(tokens + words + 1))))
        .alias("base_score"),
        (F.col("chance") + rare_raised - F.col("others") * F.log10(F.lit(float(rare)))).alias("score"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, given the corpus without every seventh document or so."""
    return score_texts(read_corpus(spark, data_dir, "documents"),
                       held_out(F.col("doc_id"), FOLDS, LEFT_OUT))
