"""Mixing sources to target weights by weighted random sampling without replacement.

Every document draws an exponential waiting time divided by its quality weight; within a
source, documents are taken in the order of these times until the source's words are
reached. A source whose target exceeds its size is taken whole as often as it fits
first. Times are grouped into bands: sums by source and band show the one band in which
a source's budget ends, and only that band is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.llm.corpus import keep, read_corpus

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BANDS = 4096


def word_count(text: Column) -> Column:
    """Number of words, separated by the six ASCII white-space characters; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """A weight up to 1 that falls with the share of words set off by symbol noise."""
    noise = F.coalesce(F.regexp_count(text, F.lit(r"[#$%&*!|]+")), F.lit(0))
    return 1 / (1 + 4 * noise / F.greatest(size, F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    Sources in code-point order, null last, have the given weights in turn. Targets share
    the total size by weight, but none exceeds ``max_epochs`` times its source's size;
    what that frees is shared among the others by weight. With sources in the order of
    cap / weight, those at their cap come first, so one pass finds the common level.
    """
    last = F.col("source").isNull()
    rank = F.row_number().over(Window.orderBy(last, "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (rank % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(max_epochs)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), last, "source")
    whole = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("level", left / open_weight)
            .withColumn("above", F.col("level") * F.col("weight") <= F.col("cap"))
            # The first source that its level doesn't push over its cap sets it for the rest.
            .withColumn("level", F.first(F.when(F.col("above"), F.col("level")), True)
                        .over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source", "source_size", F.coalesce(
                F.least(F.col("level") * F.col("weight"), F.col("cap")), F.col("cap"))
                .alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = 0, with_rows: bool = False) -> DataFrame:
    """How many words of each document the mix takes.

    Takes ``doc_id``, ``source`` and ``text``. Returns one row per input row: ``doc_id,
    source, size, source_size, target, taken``, and ``with_rows`` adds ``row``, a struct of
    all input columns; otherwise other columns are ignored. A source's taken
    words add up to its target, rounded: the document in which the budget ends is cut.
    Null sources are one source; null or empty texts have size 0 and are taken 0 times;
    repeated rows count each; rows without an id are drawn by their text; the same input
    gives the same mix.
    """
    size = word_count(F.col("text"))
    drawn = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(
        F.xxhash64("doc_id", F.lit(seed)))
    uniform = (drawn / float(2 ** 64)) + 0.5
    waiting = -F.log(F.greatest(uniform, F.lit(2.0 ** -60))) / quality_weight(
        F.col("text"), F.col("size"))
    row = [F.struct(*docs.columns).alias("row")] if with_rows else []
    sized = keep(
        docs.select("doc_id", "source", "text", size.alias("size"), *row)
        .select("doc_id", "source", "size", waiting.alias("waiting"),
                F.xxhash64("text").alias("text_hash"), *(["row"] if with_rows else []))
        .withColumn("band", F.least(F.floor((1 - F.exp(-F.col("waiting"))) * BANDS),
                                    F.lit(BANDS - 1)).cast("int")), "mix-sizes")
    bands = keep(sized.groupBy("source", "band").agg(F.sum("size").alias("band_size")),
                 "mix-bands")
    targets = source_targets(bands.groupBy("source").agg(F.sum("band_size").alias("source_size")),
                             weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("epochs", epochs.cast("long"))
               .withColumn("rest", F.round("target").cast("long")
                           - F.col("epochs") * F.col("source_size")))
    # The band in which the rest of the budget ends, and what is left of it there.
    same = F.col("b.source").eqNullSafe(F.col("t.source"))
    upto = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    ends = (bands.withColumn("upto", F.sum("band_size").over(upto)).alias("b")
            .join(targets.alias("t"), same).where("upto > rest")
            .groupBy("t.source").agg(F.min_by(F.struct("band", F.expr("rest - upto + band_size")
                                                       .alias("left")), "band").alias("end")))
    plan = keep(targets.alias("t").join(ends.alias("b"), same, "left").select(
        F.col("t.source").alias("plan_source"), "source_size", "target", "epochs",
        F.coalesce("end.band", F.lit(BANDS)).alias("end_band"), "end.left"), "mix-plan")
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    whole = F.col("epochs") * F.col("size")
    settled = rows.where("band <> end_band").withColumn(
        "taken", whole + F.when(F.col("band") < F.col("end_band"), F.col("size")).otherwise(0))
    order = Window.partitionBy("source").orderBy("waiting", "doc_id", "size", "text_hash")
    earlier = F.coalesce(F.sum("size").over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sorted_band = rows.where("band = end_band").withColumn(
        "taken", whole + F.greatest(F.lit(0), F.least(F.col("size"), F.col("left") - earlier)))
    columns = ["doc_id", "source", "size", "source_size", "target",
               F.col("taken").cast("long").alias("taken"), *(["row"] if with_rows else [])]
    return settled.select(columns).union(sorted_band.select(columns))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words the mix takes."""
    return mix_sources(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), "taken")
