"""Benchmark passages in a corpus, by fingerprints of item-sized windows.

A window has as many words as a benchmark item and stands wherever a document shares a
five-word shingle with the item, lined up on it; a window without a common shingle has
similarity 0 and needs no fingerprint. Windows and items get 64-bit SimHashes of their
shingles. The fingerprints are cut into one block more than the radius, so two within the
radius agree on a block, and a join on blocks finds them all. Survivors are compared
exactly: common shingles over all shingles, each as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.corpus import keep, read_corpus

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Fingerprint bits that may differ. Texts of similarity 0.8 differ in about 10; one pair in a
# thousand in more than 18, and none of 20,000 drawn at random in more than 22.
RADIUS = 22
_LANES = 0x0001000100010001


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """Lower-case words, split at the six ASCII white-space characters."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingles_of(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``size`` words; none for shorter texts."""
    def hashes(words: Column) -> Column:
        last = F.size(words) - size + 1
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                             lambda i: F.xxhash64(F.slice(words, i, size)))
                      ).otherwise(F.array().cast("array<bigint>"))
    return with_value(words, hashes)


def counted(shingles: Column) -> Column:
    """Shingles in order of value, repeats told apart by their number, as distinct hashes."""
    return with_value(F.array_sort(shingles), lambda ordered: F.transform(
        ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h))))


def _majority_bits(hashes: Column, k: int) -> Column:
    """Bits ``k``, ``k + 16``, ``k + 32`` and ``k + 48`` of a SimHash, counted in one number."""
    counts = F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total
                         + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_LANES)))
    return with_value(counts, lambda total: reduce(Column.bitwiseOR, [
        F.when(F.shiftrightunsigned(total, 16 * lane).bitwiseAND(F.lit(0xFFFF))
               > F.size(hashes) / 2, F.shiftleft(F.lit(1).cast("long"), 16 * lane + k))
        .otherwise(F.lit(0).cast("long")) for lane in range(4)]))


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority among up to 65,535 hashes."""
    return with_value(hashes, lambda each: reduce(
        Column.bitwiseOR, [_majority_bits(each, k) for k in range(16)]))


def blocks_of(fingerprint: Column, radius: int = RADIUS) -> Column:
    """``radius + 1`` numbered blocks of the fingerprint's 64 bits."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("number"), F.shiftrightunsigned(fingerprint, low)
                 .bitwiseAND(F.lit((1 << high - low) - 1)).alias("bits"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            min_similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Documents that hold a benchmark item, with the most similar window for each.

    Takes ``doc_id, text`` and ``item_id, text`` and ignores other columns. Returns ``doc_id,
    item_id, start, similarity``, ``start`` counting words from 0. Null texts, items of
    fewer than five words and rows without an id match nothing; rows that repeat an id
    count as one document or item.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    items = keep(
        benchmark.where("item_id is not null and text is not null")
        .select("item_id", words_of(F.col("text")).alias("words"))
        .select("item_id", F.size("words").alias("length"),
                shingles_of(F.col("words")).alias("shingles"))
        .where(F.size("shingles") > 0)
        .withColumn("counted", counted(F.col("shingles")))
        .withColumn("fingerprint", simhash(F.col("counted"))), "benchmark-items")
    marks = keep(items.select("length", F.posexplode("shingles").alias("item_start", "shingle"))
                 .distinct(), "benchmark-shingles")
    # Lined up on a common shingle, and moved inside the document at its ends.
    total = F.col("doc_shingles") + SHINGLE_WORDS - 1
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_start"), total - F.col("length")))
    places = keep(
        docs.select("doc_id", shingles_of(words_of(F.col("text"))).alias("shingles"))
        .select("doc_id", F.size("shingles").alias("doc_shingles"),
                F.posexplode("shingles").alias("at", "shingle"))
        .join(marks, "shingle").select("doc_id", start.alias("start"), "length").distinct()
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("places")),
        "benchmark-places")
    windows = (docs.join(places, "doc_id")
               .select("doc_id", F.explode(with_value(
                   words_of(F.col("text")), lambda words: F.transform("places", lambda p: F.struct(
                       p.start.alias("start"), p.length.alias("length"),
                       F.slice(words, p.start + 1, p.length).alias("words"))))).alias("window"))
               .select("doc_id", "window.start", "window.length",
                       counted(shingles_of(F.col("window.words"))).alias("counted"))
               .withColumn("fingerprint", simhash(F.col("counted"))))

    def blocked(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("block", F.explode(blocks_of(F.col("fingerprint"), radius))).select(
            F.struct(*df.columns).alias(name), "length", "block")
    # The first block on which two fingerprints agree stands for all of them.
    apart = F.bit_count(F.col("w.fingerprint").bitwiseXOR(F.col("i.fingerprint")))
    both = F.zip_with(blocks_of(F.col("w.fingerprint"), radius),
                      blocks_of(F.col("i.fingerprint"), radius), lambda a, b: a == b)
    common = F.size(F.array_intersect("w.counted", "i.counted"))
    similarity = common / (F.size("w.counted") + F.size("i.counted") - common)
    return (blocked(windows, "w").join(blocked(items, "i"), ["length", "block"])
            .where((apart <= radius) & (F.array_position(both, True) == F.col("block.number") + 1))
            .select("w.doc_id", "i.item_id", "w.start", similarity.alias("similarity"))
            .where(F.col("similarity") >= min_similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"),
                 F.max("similarity").alias("similarity")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, to keep test items out of training."""
    return find_benchmark_passages(read_corpus(spark, data_dir, "documents"),
                                   read_corpus(spark, data_dir, "benchmark"))
