"""Removal of passages that an earlier document already holds.

Passages are found by recompression. Each round joins neighbouring symbols into longer
ones: a run of one symbol, or a symbol of the "left" half of the alphabet followed by one
of the "right" half, or both. Whether two neighbours join depends on those two alone, and
a symbol's name is a hash of what it spans, so Spark tasks that never talk to each other
give equal passages the same symbols except at their edges. After two rounds every window
of 13 words holds at least one symbol that its own words determine (a window that runs
of one word leave without any stands for itself). The symbol that spans the most words
leads to the window's anchor, the seven words from its start on; there is about one for
three words.

Of documents with equal texts, only the first takes part: the others repeat it whole. For
the rest, three steps follow: anchors held by several documents mark the windows that may repeat;
these are compared by a 96-bit hash of their words; the words of windows that a smaller
document holds are removed. Texts travel compressed, once for both later steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.corpus import keep, read_corpus
from tickerscope.llm.shared import KEY_SCHEMA, held_elsewhere, key_rows
from tickerscope.llm.words import (PACKED_SCHEMA, Words, mix, pack_texts, sequence_hashes,
                                  split_words, text_slices, unpacked_texts)

WINDOW_WORDS = 13
ROUNDS = 2
ANCHOR_WORDS = 7
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def compress(names: np.ndarray, breaks: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: names of the joined symbols and the index at which each starts.

    ``breaks`` is true where a symbol starts a document; nothing joins across it.
    """
    left = (mix(names ^ np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
    joins = (names[:-1] == names[1:]) | (left[:-1] & ~left[1:])
    starts_here = np.ones(len(names), dtype=bool)
    starts_here[1:] = ~joins | breaks[1:]
    starts = np.flatnonzero(starts_here)
    ends = np.append(starts[1:], len(names))
    head, tail = names[starts], names[ends - 1]
    like_head = names == np.repeat(head, ends - starts)
    run = np.add.reduceat(like_head.astype(np.uint64), starts)
    rest = (ends - starts).astype(np.uint64) - run
    return mix(mix(head + run * _SPREAD) + np.where(rest > 0, mix(tail + rest * _SPREAD), 0)), starts


def anchors(words: np.ndarray, breaks: np.ndarray, size: int, windows: np.ndarray) -> np.ndarray:
    """Anchor of each window of ``size`` words that starts at ``windows``.

    Equal windows get equal anchors wherever they stand: only symbols whose both borders
    follow from the window's own words are considered.
    """
    low, high = windows, windows + size            # symbols the window determines
    names, spans, places = words, np.ones(len(words), dtype=np.int64), np.arange(len(words))
    for turn in range(ROUNDS):
        joined, starts = compress(names, breaks, turn)
        is_start = np.zeros(len(names) + 1, dtype=np.int64)
        is_start[starts] = 1
        is_start[len(names)] = 1
        before = np.cumsum(is_start) - is_start    # joined symbols that start before an index
        up = np.minimum(low + 1, len(names))
        down = np.maximum(high - 1, 0)
        low = before[up]
        # The last joined symbol counts only if it ends by ``down``.
        high = np.maximum(before[down] - 1 + is_start[down], low)
        names, breaks, spans = joined, breaks[starts], np.add.reduceat(spans, starts)
        places = places[starts]
    # Long symbols come first, as short ones are often common words; then the order of hashes.
    shortness = (15 - np.minimum(spans, 15)).astype(np.uint64) << np.uint64(60)
    marks = np.append(mix(names ^ _SPREAD) >> np.uint64(4) | shortness, _NONE)
    places = np.append(places, len(words))
    context = min(ANCHOR_WORDS, size)
    least, chosen = np.full(len(windows), _NONE), np.full(len(windows), -1)
    for step in range(int((high - low).max(initial=0))):
        at = np.where(low + step < high, low + step, len(names))
        mark = np.where(places[at] + context <= windows + size, marks[at], _NONE)
        chosen = np.where(mark < least, places[at], chosen)
        np.minimum(least, mark, out=least)
    found = np.full(len(windows), _NONE)
    found[chosen >= 0] = sequence_hashes(words, context, seed=4)[chosen[chosen >= 0]]
    return found


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and text number of every window that lies in one text."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return words.first[:-1][text] + within, text


def window_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text number and anchor of every window of consecutive texts."""
    windows, text = _windows(words, size)
    if len(windows) == 0:
        return windows, text, np.empty(0, np.uint64)
    breaks = np.zeros(len(words.hashes), dtype=bool)
    breaks[words.first[:-1][np.diff(words.first) > 0]] = True
    found = anchors(words.hashes, breaks, size, windows)
    bare = found == _NONE
    if bare.any():
        found[bare] = sequence_hashes(words.hashes, size, seed=3)[windows[bare]]
    return windows, text, found


def _distinct(*columns: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort(columns)
    columns = [c[order] for c in columns]
    new = np.ones(len(order), dtype=bool)
    if len(order):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [c[new] for c in columns]


def _combined(parts: list[list[np.ndarray]]) -> pa.RecordBatch | None:
    parts = [p for p in parts if len(p[0])]
    if not parts:
        return None
    keys, checks, docs = (np.concatenate(c) for c in zip(*parts))
    return key_rows(keys, checks, docs)


def anchor_rows(size: int):
    """Task function: distinct anchors of each document, combined by batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, parts = batch.column(0).to_numpy(), batch.column(1), []
            for start, stop in text_slices(texts):
                words = split_words(texts.slice(start, stop - start))
                _, text, found = window_anchors(words, size)
                steps = np.ones(len(found), dtype=bool)
                steps[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
                keys, docs = _distinct(found[steps], ids[start:stop][text[steps]])
                parts.append([keys, np.zeros(len(keys), np.uint64), docs])
            rows = _combined(parts)
            if rows is not None:
                yield rows
    return run


def _window_keys(words: Words, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """96 bits for each window, in two numbers."""
    return (sequence_hashes(words.hashes, size, seed=1)[at],
            sequence_hashes(words.hashes, size, seed=2)[at] >> np.uint64(32))


def candidate_rows(size: int):
    """Task function: windows whose anchor other documents hold, combined by batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(3).is_valid())
            ids, parts = batch.column(0).to_numpy(), []
            for start, stop, texts in unpacked_texts(batch):
                words = split_words(texts)
                windows, text, found = window_anchors(words, size)
                lists = batch.column(3).slice(start, stop - start)
                owner = np.repeat(np.arange(stop - start),
                                  lists.value_lengths().to_numpy(zero_copy_only=False))
                held = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                # One number for (text, anchor); a chance match only adds a candidate.
                wanted = np.unique(mix(held + owner.astype(np.uint64) * _SPREAD))
                here = mix(found + text.astype(np.uint64) * _SPREAD)
                place = np.minimum(np.searchsorted(wanted, here), max(len(wanted) - 1, 0))
                hit = wanted[place] == here if len(wanted) else np.zeros(len(here), bool)
                keys, checks = _window_keys(words, windows[hit], size)
                parts.append(_distinct(keys, checks, ids[start:stop][text[hit]]))
            rows = _combined(parts)
            if rows is not None:
                yield rows
    return run


def _keep_words(text: str, repeated: np.ndarray | None, copied: list[str] | None,
                size: int) -> tuple[int, int, str]:
    """Number of words, number removed, and the kept words of one text.

    ``copied`` holds digests of the document's texts that a smaller document has, too.
    """
    words = text.encode().split()                  # on the six white-space bytes
    if len(words) >= size and copied and hashlib.sha256(text.encode()).hexdigest() in copied:
        return len(words), len(words), ""
    if len(words) < size or repeated is None:
        return len(words), 0, b" ".join(words).decode()
    keys = sequence_hashes(split_words(pa.array([text])).hashes, size, seed=1).view(np.int64)
    found = np.flatnonzero(np.isin(keys, repeated))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[found] += 1
    change[found + size] -= 1
    covered = np.cumsum(change[:-1]) > 0
    kept = [w for w, gone in zip(words, covered.tolist()) if not gone]
    return len(words), int(covered.sum()), b" ".join(kept).decode()


def remove_rows(size: int):
    """Task function: each text without the words of its repeated windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in unpacked_texts(batch):
                rows = [_keep_words(text.as_py(), keys.values.to_numpy() if keys.is_valid else None,
                                    copied.as_py(), size) for text, keys, copied in
                        zip(texts, batch.column(3)[start:stop], batch.column(4)[start:stop])]
                n_words, n_removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(n_words, pa.int64()),
                     pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each text the words of windows that a document with a smaller id holds.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns one row per input row:
    ``doc_id, n_words, n_removed, kept_text`` (kept words joined by one space). Windows are
    judged on the input texts. A null or empty text has no words; a text shorter than the
    window keeps them all; rows with one id count as one document and are each returned;
    a row without an id keeps its words and makes no other row lose any.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    usable = docs.where("doc_id is not null and text is not null")
    hashed = usable.select("doc_id", F.sha2("text", 256).alias("digest"))
    first = keep(hashed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                 .where("n > 1"), "equal-texts")
    is_copy = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    # A repeated id can hold copies and texts of its own; only ids without the latter are done.
    copies = keep(hashed.join(first, "digest", "left").groupBy("doc_id").agg(
        F.collect_set(F.when(is_copy, F.col("digest"))).alias("copied"),
        F.bool_and(is_copy).alias("done")).where(F.size("copied") > 0), "copies")
    marked = (held_elsewhere(usable.mapInArrow(anchor_rows(window), KEY_SCHEMA))
              .where("shared").groupBy("doc_id").agg(F.collect_list("key").alias("held"))
              .join(copies.where("done"), "doc_id", "left_anti"))
    # All joins are left ones on the same rows, so that Spark deals them out once.
    packed = docs.mapInArrow(pack_texts, PACKED_SCHEMA)
    candidates = packed.join(marked, "doc_id", "left").mapInArrow(candidate_rows(window), KEY_SCHEMA)
    repeated = (held_elsewhere(candidates).where("smaller")
                .groupBy("doc_id").agg(F.collect_list("key").alias("repeated")))
    return packed.join(repeated, "doc_id", "left").join(copies.drop("done"), "doc_id", "left").mapInArrow(
        remove_rows(window), "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of
    the kept words, for auditing a de-duplicated corpus."""
    return (remove_repeats(read_corpus(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed",
                    F.sha2(F.col("kept_text"), 256).alias("kept_sha256")))
