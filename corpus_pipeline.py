"""From raw documents to a training mix.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the corpus tables, and returns a DataFrame that is written as Parquet and read again
for the next. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.corpus import keep, read_corpus
from tickerscope.llm.decontamination import find_benchmark_passages
from tickerscope.llm.mixing import mix_sources
from tickerscope.llm.near_duplicates import link_near_duplicates
from tickerscope.llm.secrets import redact_secrets
from tickerscope.llm.toxicity import CUT_SCORE, toxicity_scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the cut. Null texts stay."""
    score = toxicity_scorer(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(score(F.col("text")) < CUT_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, which share at
    least 80 % of their five-word shingles. Rows without an id and rows without words stay;
    rows that share an id stay or go together."""
    later = (link_near_duplicates(docs, size=5, percent=80)
             .where("component_id < doc_id").select("doc_id").distinct())
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = find_benchmark_passages(docs, read_corpus(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that the mix takes, with ``taken``, the number of words it takes of each,
    repeats counted."""
    return (mix_sources(docs.drop("taken"), with_rows=True).where("taken > 0")
            .select("row.*", "taken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
