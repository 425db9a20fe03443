"""Grouping spelling variants: words one edit apart, tied to a far more frequent form.

Two words that differ by one inserted, deleted or replaced character share their first or
their second half, so words meet in groups of one half. Tasks compare them there in dense
tiles: words are rows of padded code-point matrices, and a pair is one edit apart if its
common prefix and suffix together reach the longer word's length minus one. Groups beyond
a size are cut into blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.llm.corpus import keep

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variants.
DOMINANCE = 10
BLOCK_WORDS = 2048
_TILE = 256
NEAR_SCHEMA = "word string, near long, near_n long, near_word string"


def lower_ascii(text: Column) -> Column:
    """Maps A to Z to small letters and leaves every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, word`` for every run of at least ``min_length`` letters in the whole texts, in
    small letters. Null and empty texts have none."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{LETTERS}{{{min_length},}}"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", lower_ascii(F.col("word")).alias("word"))


def _halves(words: DataFrame, block_words: int) -> DataFrame:
    """Every word once for each group and pair of blocks in which it is compared.

    A pair belongs to the length of its longer word. So that both find each other there, a
    word stands under its own length and the next one.
    """
    length = F.length("word")
    sizes = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
    half = F.floor(F.col("longer") / 2).cast("int")
    sides = F.array(F.struct(F.lit(0).alias("side"), F.expr("left(word, longer div 2)").alias("half")),
                    F.struct(F.lit(1).alias("side"), F.expr("right(word, longer - longer div 2)")
                             .alias("half")))
    rows = sizes.where(half >= 1).select("word", "n", "longer", F.explode(sides).alias("s")).select(
        "word", "n", "longer", "s.side", "s.half")
    group = ["longer", "side", "half"]
    large = (rows.groupBy(*group).agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks"))
             .where("blocks > 1"))
    rows = rows.join(large, group, "left").withColumn(
        "block", F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    return rows.withColumn("other", other).select(
        *group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "word", "n", F.signum(F.col("block") - F.col("other")).cast("int").alias("part"))


def _one_edit_apart(words: np.ndarray, longer: np.ndarray, side: np.ndarray, part: np.ndarray,
                    group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (smaller first) of rows of one group that are one edit apart.

    Rows are sorted by group, so each tile of rows meets the following tiles up to the end of
    its last group.
    """
    left = words.view(np.uint32).reshape(len(words), -1)
    if left.max(initial=0) < 256:
        left = left.astype(np.uint8)
    width = left.shape[1]
    length = (left != 0).sum(axis=1)
    right = np.take_along_axis(left, (np.arange(width) + length[:, None]) % width, axis=1)[:, ::-1]
    ends = np.searchsorted(group, group, side="right")
    found = []
    for top in range(0, len(words), _TILE):
        rows = slice(top, top + _TILE)
        for start in range(top, int(ends[rows][-1]), _TILE):
            columns = slice(start, start + _TILE)
            most = int(max(length[rows].max(), length[columns].max()))
            shared = []
            for codes in (left, right):
                a, b = codes[rows, :most].T, codes[columns, :most].T
                same = np.ones((a.shape[1], b.shape[1]), dtype=bool)
                total = np.zeros(same.shape, dtype=np.uint16)
                for k in range(most):
                    same &= a[k][:, None] == b[k]
                    total += same & (a[k] != 0)[:, None]
                shared.append(total)
            prefix, suffix = shared
            near = (prefix + suffix >= longer[rows, None] - 1) & (group[rows, None] == group[columns])
            i, j = np.nonzero(near)
            prefix = prefix[i, j]
            i, j = i + top, j + start
            # A pair with both halves in common was found by the first; blocks meet other blocks.
            keep_pair = ((i < j) & (np.maximum(length[i], length[j]) == longer[i])
                         & ((side[i] == 0) | (prefix < longer[i] // 2))
                         & ((part[i] == 0) & (part[j] == 0) | (part[i] != part[j])))
            found.append((i[keep_pair], j[keep_pair]))
    i, j = (np.concatenate(x) for x in zip(*found))
    return i, j


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: for each word of a group, how many others are near and the most
    frequent of them. Rows come sorted by group and word; a group may span batches."""
    def near_words(table: pa.Table) -> pa.RecordBatch:
        longer, side, part, n = (table[c].to_numpy() for c in ("longer", "side", "part", "n"))
        new = np.ones(len(table), dtype=bool)
        new[1:] = ~_same_as_before(table)
        group = np.cumsum(new)
        i, j = _one_edit_apart(np.array(table["word"].to_pylist(), dtype=str), longer, side, part, group)
        own, other = np.concatenate([i, j]), np.concatenate([j, i])
        order = np.lexsort((other, -n[other], own))
        own, other = own[order], other[order]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
        return pa.RecordBatch.from_arrays(
            [table["word"].take(pa.array(own[first])).combine_chunks(),
             pa.array(np.diff(np.append(first, len(own)))), pa.array(n[other[first]]),
             table["word"].take(pa.array(other[first])).combine_chunks()],
            names=["word", "near", "near_n", "near_word"])

    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if waiting is not None:
            table = pa.concat_tables([waiting, table])
        starts = np.flatnonzero(~_same_as_before(table)) + 1
        last = int(starts[-1]) if len(starts) else 0       # the last group may go on
        if last:
            yield near_words(table.slice(0, last).combine_chunks())
        waiting = table.slice(last)
    if waiting is not None and len(waiting):
        yield near_words(waiting.combine_chunks())


def _same_as_before(table: pa.Table) -> np.ndarray:
    """For every row but the first, whether it belongs to the group of the row before."""
    same = np.ones(max(len(table) - 1, 0), dtype=bool)
    for name in ("longer", "side", "low", "high"):
        values = table[name].to_numpy()
        same &= values[1:] == values[:-1]
    half = np.array(table["half"].to_pylist(), dtype=object)
    return same & (half[1:] == half[:-1])


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, near_word, near_n`` for every word with others one edit apart: their
    number and the most frequent one (ties: the first in code-point order).

    Takes distinct words with their frequency ``n``.
    """
    group = ["longer", "side", "half", "low", "high"]
    found = (_halves(words, block_words).repartition(*group).sortWithinPartitions(*group, "word")
             .mapInArrow(_compare, NEAR_SCHEMA))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near_word"))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near_word", (-F.col("best.less")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of forms ends. Frequencies rise tenfold from
    link to link, so a few doubling steps reach the end of any chain."""
    roots = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = keep(roots.join(further, "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root"),
                              F.col("next").isNotNull().alias("moved")), "roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   dominance: int = DOMINANCE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every frequent word with its form and the root of its group.

    Takes one row for each occurrence of a ``word``; nulls and other columns are ignored. Words
    of fewer than ``min_length`` characters or ``min_count`` occurrences take no part. A word's
    form is the most frequent word one edit apart, if that is at least ``dominance`` times as
    frequent. Returns ``word, n, n_near, form, form_n, root``; a word without a form is its own
    root.
    """
    counts = keep(words.where(F.length("word") >= min_length).groupBy("word")
                  .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    has_form = F.col("near_n") >= dominance * F.col("n")
    near = counts.join(near_words(counts, block_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("near_word")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n"))
    near = keep(near, "word-forms")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
