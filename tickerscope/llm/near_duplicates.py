"""Near-duplicate documents: exact Jaccard similarity of their word shingles.

Two documents that are similar enough share a shingle among the first few of both, in
any fixed order of shingles. Three filters follow from this, none of which loses a link:

1. Documents with equal sets are one. Of the others, those are done that find too few of
   their first shingles, in the order of hashes, among the first ones of others.
2. For those left, all shingles are looked up. A document with too few shared ones is done,
   which settles documents that merely hold a common passage.
3. The rest order shared shingles from rare to common. A document whose prefix holds common
   ones lengthens it and asks for as many more matches before a pair is compared.

Documents whose prefixes meet too few others' are done. The rest form neighbourhoods by the
rarest of their prefix shingles, which are compared in blocks of bounded size; a task reports
only the links that join its documents into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.components import components
from tickerscope.llm.corpus import keep, read_corpus
from tickerscope.llm.shared import KEY_SCHEMA, held_elsewhere, key_rows
from tickerscope.llm.words import (PACKED_SCHEMA, mix, pack_texts, sequence_hashes, split_words,
                                  text_slices, unpacked_texts)

SHINGLE_WORDS = 4
MIN_PERCENT = 85
# Matches asked for in the order of hashes, by 100 shingles, where common ones aren't known yet.
FIRST_MATCHES_PERCENT = 6
MAX_MATCHES = 4
# Documents compared in one task, and shingles it counts at a time.
BLOCK_DOCUMENTS = 512
_COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case."""
    for start, stop in text_slices(texts):
        words = split_words(texts.slice(start, stop - start), lower=True)
        for first, last in zip(words.first[:-1], words.first[1:]):
            own = words.hashes[first:last]
            yield np.unique(sequence_hashes(own, min(size, len(own)))) if len(own) else own


def least_common(count: int, percent: int) -> int:
    """Fewest shingles that a similar document shares with one of ``count`` shingles."""
    return -(-count * percent // 100)


def first_matches(count: int) -> int:
    """Matches by which a document's first prefix is longer than one match needs."""
    return 1 + count * FIRST_MATCHES_PERCENT // 100


def _set_rows(size: int, percent: int):
    """Task function: size, 128-bit signature and first shingles of every document."""
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column(1), size):
                n = len(found)
                sums = [int((mix(found ^ np.uint64(seed)).sum(dtype=np.uint64)).view(np.int64))
                        if n else 0 for seed in (1, 2)]
                # A similar document has at least this many, and so has its own prefix.
                least = least_common(n, percent)
                # A copy, as a view would hold the whole set in memory.
                prefix = found[:n - least + first_matches(n)].view(np.int64).copy()
                rows.append((n, *sums, first_matches(least), prefix))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                names=["doc_id", "n_shingles", "sum1", "sum2", "asked", "prefix"])
    return run


def _list_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: one key per element of an array column, combined by batch."""
    for batch in batches:
        lists = batch.column(1)
        docs = np.repeat(batch.column(0).to_numpy(),
                         lists.value_lengths().to_numpy(zero_copy_only=False))
        keys = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        if len(keys):
            yield key_rows(keys, np.zeros(len(keys), np.uint64), docs)


def _shingle_rows(size: int):
    """Task function: one key per shingle of a document, combined by batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, _, texts in unpacked_texts(batch) for s in shingle_sets(texts, size)]
            keys = np.concatenate(sets)
            if len(keys):
                yield key_rows(keys, np.zeros(len(keys), np.uint64),
                               np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets]))
    return run


def choose_prefix(counts: np.ndarray, size: int, percent: int) -> tuple[int, int]:
    """Prefix length within the shared shingles, and matches to ask for.

    ``counts`` says how many documents hold each shared shingle, rare ones first. One more
    match costs one more shingle's documents to look through and is taken to halve the
    pairs to compare.
    """
    unshared = size - len(counts)
    length = max(size - least_common(size, percent) + 1 - unshared, 0)
    best = (np.inf, length, 1)
    for matches in range(1, MAX_MATCHES + 1):
        upto = length + matches - 1
        if upto > len(counts):
            break
        looked_at = float(counts[:upto].sum())
        cost = looked_at + size * looked_at / max(upto, 1) / 2 ** (matches - 1)
        best = min(best, (cost, upto, matches))
    return best[1], best[2]


def _prefix_rows(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = [choose_prefix(np.array([s["docs"] for s in shared]), size, percent)
                      for shared, size in zip(batch["shared"], batch["n_shingles"])]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": batch["n_shingles"],
                "shingles": [[s["key"] for s in shared] for shared in batch["shared"]],
                "upto": [c[0] for c in chosen], "matches": [c[1] for c in chosen]})
    return run


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each left and each right set."""
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(common), _COLUMNS):
        part = common[start:start + _COLUMNS]
        sides = []
        for sets in (left, right):
            held = np.zeros((len(sets), len(part)), dtype=np.float32)
            for row, own in enumerate(sets):
                held[row, np.isin(part, own, assume_unique=True)] = 1
            sides.append(held)
        total += sides[0] @ sides[1].T
    return total


def block_links(block: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join a block's similar documents into groups, a spanning forest.

    With two halves, only pairs across them are compared; others belong to other blocks.
    """
    halves = [block[block["half"] == h] for h in sorted(block["half"].unique())]
    left, right = halves[0], halves[-1]
    if len(block) < 2:
        return []
    sets = [[np.asarray(s) for s in side["shingles"]] for side in (left, right)]
    starts = [[s[:n] for s, n in zip(own, side["upto"])] for own, side in zip(sets, (left, right))]
    asked = np.minimum.outer(left["matches"].to_numpy(), right["matches"].to_numpy())
    pairs = _overlaps(*starts) >= asked
    if left is right:
        pairs = np.triu(pairs, 1)
    rows, columns = np.flatnonzero(pairs.any(axis=1)), np.flatnonzero(pairs.any(axis=0))
    if len(rows) == 0:
        return []
    common = _overlaps([sets[0][r] for r in rows], [sets[1][c] for c in columns])
    sizes = np.add.outer(left["n_shingles"].to_numpy()[rows], right["n_shingles"].to_numpy()[columns])
    similar = (100 * common >= percent * (sizes - common)) & pairs[np.ix_(rows, columns)]
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x
    links, ids = [], (left["doc_id"].to_numpy()[rows], right["doc_id"].to_numpy()[columns])
    for r, c in zip(*np.nonzero(similar)):
        a, b = int(ids[0][r]), int(ids[1][c])
        if find(a) != find(b):
            root[find(a)] = find(b)
            links.append((a, b))
    return links


def neighbourhoods(documents: DataFrame) -> DataFrame:
    """Documents that can have a similar one, with ``near``, the same for similar ones.

    Two similar documents have as many prefix shingles in common as the less demanding one
    asks for. So a document is left out if fewer of its prefix shingles lie in other
    prefixes. Without the last ones, which are there for the further matches, two similar
    documents still have one in common: only these, the rarest, tie a neighbourhood.
    """
    starts = documents.select("doc_id", "matches", "upto", F.posexplode(
        F.slice("shingles", 1, F.col("upto"))).alias("place", "key"))
    met = starts.groupBy("key").agg(F.count("*").alias("docs"), F.min("matches").alias("least"))
    able = keep(starts.join(met.where("docs > 1"), "key").groupBy("doc_id", "matches")
                .agg(F.count("*").alias("found"), F.min("least").alias("least"))
                .where("found >= least(matches, least)").select("doc_id"), "able")
    ties = starts.where("place <= upto - matches").join(able, "doc_id", "left_semi")
    first = ties.groupBy("key").agg(F.min("doc_id").alias("b"))
    near = components(ties.join(first, "key").select(F.col("doc_id").alias("a"), "b"))
    # A root has no link of its own.
    return (documents.join(able, "doc_id", "left_semi")
            .join(near, F.col("doc_id") == F.col("vertex"), "left")
            .withColumn("near", F.coalesce("component", "doc_id")).drop("vertex", "component"))


def _similar_links(documents: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between documents given with shared shingles and prefixes."""
    placed = neighbourhoods(documents)
    # Neighbourhoods of one document have nothing to compare.
    sizes = keep(placed.groupBy("near").agg(F.count("*").alias("docs"),
                                            F.sum(F.size("shingles")).alias("shingles_held"))
                 .where("docs > 1").withColumn("parts", F.ceil(F.greatest(
                     F.col("docs") / block, F.col("shingles_held") / (block * _COLUMNS))))
                 .drop("shingles_held"), "neighbourhoods")
    packs = max(1, -(-(sizes.where("parts = 1").agg(F.sum("docs")).first()[0] or 0) // block))
    placed = placed.join(sizes, "near")
    # Small neighbourhoods share a block; those of several parts meet part by part.
    small = placed.where("parts = 1").select(
        F.lit(-1).cast("long").alias("near"), F.pmod(F.xxhash64("near"), F.lit(packs)).alias("i"),
        F.lit(0).cast("long").alias("j"), F.lit(0).alias("half"), *documents.columns)
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    large = placed.where("parts > 1").withColumn("own", own).withColumn("other", meets).select(
        "near", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).cast("int").alias("half"), *documents.columns)
    return (small.union(large).groupBy("near", "i", "j").applyInPandas(
        lambda rows: pd.DataFrame(block_links(rows, percent), columns=["a", "b"]), "a long, b long"))


def link_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                         block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Groups of documents linked by near-duplicates: ``doc_id, n_shingles, component_id``.

    Takes ``doc_id`` and ``text`` and ignores other columns. Documents are linked when the
    shingles they share are at least ``percent`` per cent of all they hold;
    ``component_id`` is the smallest id that links lead to. A text shorter than a shingle is
    one itself; null, empty and blank texts hold none and are linked with nothing. Rows
    that repeat an id are each returned; rows without an id are their own group, null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sets = keep(docs.mapInArrow(_set_rows(size, percent), "doc_id long, n_shingles long, "
                                "sum1 long, sum2 long, asked long, prefix array<long>"),
                "shingle-sets")
    same = ["n_shingles", "sum1", "sum2"]
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    classes = keep(usable.groupBy(*same).agg(F.min("doc_id").alias("first")), "equal-sets")
    chosen = usable.join(classes.select("first"), F.col("doc_id") == F.col("first"), "left_semi")
    asking = keep(held_elsewhere(chosen.select("doc_id", "prefix").mapInArrow(_list_rows, KEY_SCHEMA))
                  .where("shared").groupBy("doc_id").agg(F.count("*").alias("found"))
                  .join(sets.select("doc_id", "asked").distinct(), "doc_id")
                  .where("found >= asked").select("doc_id"), "asking")
    texts = docs.mapInArrow(pack_texts, PACKED_SCHEMA).join(asking, "doc_id", "left_semi")
    shared = keep(held_elsewhere(texts.mapInArrow(_shingle_rows(size), KEY_SCHEMA)).where("shared")
                  .groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
                  .join(sets.select("doc_id", "n_shingles").distinct(), "doc_id")
                  .where(F.size("keys") * 100 >= F.col("n_shingles") * percent), "shared-shingles")
    held = shared.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    counts = held.groupBy("key").agg(F.count("*").alias("docs")).where("docs > 1")
    ordered = (held.join(counts, "key").groupBy("doc_id", "n_shingles")
               .agg(F.array_sort(F.collect_list(F.struct("docs", "key"))).alias("shared"))
               .where(F.size("shared") * 100 >= F.col("n_shingles") * percent))
    documents = keep(ordered.mapInPandas(
        _prefix_rows(percent), "doc_id long, n_shingles long, shingles array<long>, upto int, "
        "matches int"), "prefixes")
    groups = keep(components(_similar_links(documents, percent, block)), "groups")
    reached = keep(classes.join(groups, F.col("first") == F.col("vertex"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id")), "reached")
    alone = sets.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return usable.join(reached, same).select("doc_id", "n_shingles", "component_id").union(alone)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of shingles and the first document of its group of
    near-duplicates, to keep one of each."""
    return link_near_duplicates(read_corpus(spark, data_dir, "documents"))
