"""Finding keys that several documents hold, without a hot key meeting in one task.

A task that reads documents first combines its own batch: of the documents that hold a
key, only the one with the smallest id asks the rest of the corpus about it; the others
are settled on the spot. A key therefore sends one row per batch at most, however many
documents hold it, and settled rows spread over all tasks by their document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY_SCHEMA = "route long, key long, check long, doc_id long, copies long"


def key_rows(keys: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """Rows for ``held_elsewhere`` from one batch's (key, check, document) triples.

    Triples that repeat count once, so that a document's copies don't settle one another.
    ``copies`` counts the batch's documents with the key on the asking row and is 0 on
    settled rows, whose ``route`` is their document; asking rows have route -1.
    """
    order = np.lexsort((docs, checks, keys))
    keys, checks, docs = keys[order], checks[order], docs[order]
    repeats = np.zeros(len(keys), dtype=bool)
    repeats[1:] = (keys[1:] == keys[:-1]) & (checks[1:] == checks[:-1]) & (docs[1:] == docs[:-1])
    if repeats.any():
        keys, checks, docs = keys[~repeats], checks[~repeats], docs[~repeats]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    first = np.flatnonzero(new)
    copies = np.zeros(len(keys), dtype=np.int64)
    copies[first] = np.diff(np.append(first, len(keys)))
    route = np.where(new, np.int64(-1), docs)
    checks = np.where(new, checks, np.uint64(0))   # settled rows meet no others
    return pa.RecordBatch.from_arrays(
        [pa.array(route), pa.array(keys.view(np.int64)), pa.array(checks.view(np.int64)),
         pa.array(docs), pa.array(copies)], names=["route", "key", "check", "doc_id", "copies"])


def held_elsewhere(rows: DataFrame) -> DataFrame:
    """Adds to each row of ``key_rows``: ``smaller``, whether a smaller document holds the
    key, and ``shared``, whether any other document does."""
    group = Window.partitionBy("route", "key", "check")
    ordered = group.orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    settled = F.col("route") != -1
    return (rows
            .withColumn("least", F.first("doc_id").over(ordered))
            .withColumn("next", F.lead("doc_id").over(group.orderBy("doc_id")))
            .withColumn("smaller", settled | (F.col("least") < F.col("doc_id")))
            .withColumn("shared", F.col("smaller") | (F.col("copies") > 1)
                        | F.coalesce(F.col("next") != F.col("doc_id"), F.lit(False))))
