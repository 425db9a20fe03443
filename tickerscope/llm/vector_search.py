"""Exact nearest vectors by inner product, with M-trees over blocks of rows.

Vectors are dealt into blocks of bounded size, each indexed by an M-tree: pages of rows
around a routing vector, pages grouped into nodes around another, every entry stored
with its covering radius and its distance to the one above. A search opens the most
promising entry first and skips entries and rows that the triangle inequality rules out
from stored distances. Queries come in blocks too and meet every tree, many at a time, as
one matrix product serves all that open the same page; the best rows of all trees are merged.

Inner products become distances by one more component that gives all rows the same
length: the row nearest to a query is then the one with the largest inner product.
"""

from __future__ import annotations

import heapq
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.llm.corpus import keep, read_corpus

TOP = 5
SCALE = 256
TREE_ROWS = 16_384
QUERY_ROWS = 4_096
QUERY_STEP = 50
# Queries that go down a tree at once, and rows that they meet at once.
QUERIES_TOGETHER = 128
ROWS_TOGETHER = 512


def _distances(rows: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - center) ** 2).sum(axis=1))


def _squares(vectors: np.ndarray) -> np.ndarray:
    return (vectors.astype(float) ** 2).sum(axis=1)


def _lifted(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([queries, np.zeros(len(queries))])


def _nearest(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (-2 * rows @ centers.T + (centers ** 2).sum(axis=1)).argmin(axis=1)


class MTree:
    """Two levels of routing vectors over one block of vectors with whole components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        squares = _squares(vectors)
        self.reach = squares.max(initial=0.0)
        # Rounding errors must never rule out a row.
        self.slack = 1e-6 * (1 + math.sqrt(self.reach))
        lifted = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        pages = max(1, round(math.sqrt(len(ids)) / 2))
        self.routes, page_of, row_distance = self._group(lifted, pages)
        # The rows of a page lie together, by their distance to its routing vector.
        order = np.lexsort((row_distance, page_of))
        self.ids, self.vectors, self.row_distance = ids[order], vectors[order], row_distance[order]
        ends = np.searchsorted(page_of[order], np.arange(len(self.routes) + 1))
        self.pages = [slice(start, end) for start, end in itertools.pairwise(ends)]
        self.radius = np.array([self.row_distance[p].max(initial=0.0) for p in self.pages])
        self.nodes, node_of, self.page_distance = self._group(self.routes,
                                                              max(1, round(math.sqrt(pages))))
        self.members = [np.flatnonzero(node_of == n) for n in range(len(self.nodes))]
        self.node_radius = np.array([(self.page_distance + self.radius)[m].max(initial=0.0)
                                     for m in self.members])

    @staticmethod
    def _group(rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Routing rows spread over the input, each row's nearest one, and its distance."""
        centers = np.unique(rows[np.linspace(0, len(rows) - 1, count).astype(int)], axis=0)
        nearest = _nearest(rows, centers)
        return centers, nearest, np.sqrt(((rows - centers[nearest]) ** 2).sum(axis=1))

    def search(self, own_ids: np.ndarray, queries: np.ndarray, top: int) -> pd.DataFrame:
        """Best rows for each query other than its own, ties to smaller ids."""
        # Queries near each other open the same pages.
        order = np.argsort(_nearest(_lifted(queries), self.routes), kind="stable")
        parts = np.array_split(order, -(-len(order) // QUERIES_TOGETHER))
        return pd.concat([self._search_together(own_ids[p], queries[p], top) for p in parts])

    def _search_together(self, own_ids: np.ndarray, queries: np.ndarray, top: int) -> pd.DataFrame:
        """Take queries down the tree together: a page meets all that need it in one product."""
        lifted, lengths = _lifted(queries), _squares(queries)
        best = BestRows(own_ids, top)
        limit = np.full(len(queries), math.inf)     # distance beyond which no row can enter the result
        queue: list[tuple[float, int, int, np.ndarray]] = []

        def add(is_page: int, entry: int, center: np.ndarray, radius: float, asking: np.ndarray) -> None:
            distance = np.full(len(queries), math.inf)
            distance[asking] = _distances(lifted[asking], center)
            heapq.heappush(queue, ((distance - radius).min(), is_page, entry, distance))

        for node, center in enumerate(self.nodes):
            add(0, node, center, self.node_radius[node], np.arange(len(queries)))
        while queue:
            _, is_page, entry, distance = heapq.heappop(queue)
            if not is_page:
                for page in self.members[entry]:
                    # The stored distance to the node rules pages out before theirs is computed.
                    stored = np.abs(distance - self.page_distance[page]) - self.radius[page]
                    if len(asking := np.flatnonzero(stored <= limit)):
                        add(1, int(page), self.routes[page], self.radius[page], asking)
                continue
            asking = np.flatnonzero(distance - self.radius[entry] <= limit)
            if not len(asking):
                continue
            near, far = (distance - limit)[asking].min(), (distance + limit)[asking].max()
            page = self.pages[entry]
            first, last = page.start + np.searchsorted(self.row_distance[page], [near, far])
            for start in range(first, last, ROWS_TOGETHER):
                rows = slice(start, min(start + ROWS_TOGETHER, last))
                best.add(asking, self.ids[rows], queries[asking] @ self.vectors[rows].T)
            limit = np.sqrt(np.maximum(lengths + self.reach - 2.0 * best.last_score, 0)) + self.slack
            limit[~best.full] = math.inf
        return best.table()


class BestRows:
    """The ``top`` rows with the highest scores seen so far for each query, ties to smaller ids."""

    def __init__(self, own_ids: np.ndarray, top: int):
        self.own_ids, self.top = own_ids, top
        self.query, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))
        # What a row has to beat: anything, until a query has ``top`` rows.
        self.full = np.zeros(len(own_ids), bool)
        self.last_score = np.full(len(own_ids), np.iinfo(np.int64).min)
        self.last_id = np.full(len(own_ids), np.iinfo(np.int64).max)

    def add(self, asking: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Takes the scores of some rows (columns) for the queries ``asking``."""
        at, row = np.nonzero(scores >= self.last_score[asking, None].astype(scores.dtype))
        query, ids, scores = asking[at], ids[row], scores[at, row].astype(np.int64)
        better = (ids != self.own_ids[query]) & ((scores > self.last_score[query])
                                                 | (ids < self.last_id[query]))
        if not better.any():
            return
        query, ids, scores = (np.append(old, new[better]) for old, new in (
            (self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, rank = order[rank < self.top], rank[rank < self.top]
        self.query, self.ids, self.scores = query[order], ids[order], scores[order]
        last = rank == self.top - 1
        self.full[self.query[last]] = True
        self.last_score[self.query[last]] = self.scores[last]
        self.last_id[self.query[last]] = self.ids[last]

    def table(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.own_ids[self.query], "vec_id": self.ids,
                             "score": self.scores})


def _stacked(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for k, vector in enumerate(vectors):
        rows[k, :len(vector)] = vector
    return rows


def _as_floats(rows: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same vectors as floats, which multiply faster, if their products stay exact: sums of
    whole numbers do up to 2**53, and no sum exceeds the larger squared length."""
    if max(_squares(rows).max(), _squares(queries).max()) < 2.0 ** 52:
        return rows.astype(float), queries.astype(float)
    return rows, queries


def _search_block(top: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not (len(rows) and len(queries)):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(rows["vector"].map(len).max(), queries["vector"].map(len).max())
        vectors, wanted = _as_floats(_stacked(rows["vector"], width), _stacked(queries["vector"], width))
        return MTree(rows["vec_id"].to_numpy(), vectors).search(queries["vec_id"].to_numpy(), wanted, top)
    return run


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and integer components; vectors that are null or hold a component that is
    null, not a number or infinite are left out, as are rows without an id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
                "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = TOP,
                    tree_rows: int = TREE_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``top`` rows with the largest inner product for every row where ``is_query``.

    Takes ``vec_id`` and ``vector`` (integers) and returns ``query_id, rank, vec_id,
    score``, ranks from 1, ties to the smaller id. Rows with the query's id are its own and
    don't count; other repeated rows each do. A shorter vector counts as ending in zeros.
    """
    vectors = keep(vectors.select("vec_id", "vector", is_query.alias("is_query")), "vectors")
    sizes = vectors.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    trees = max(1, -(-sizes["rows"] // tree_rows))
    blocks = max(1, -(-sizes["queries"] // query_rows))

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = vectors.select("vec_id", "vector", part(trees).alias("tree"), every(blocks).alias("block"))
    queries = (vectors.where("is_query")
               .select("vec_id", "vector", part(blocks).alias("block"), every(trees).alias("tree")))
    found = (rows.groupBy("tree", "block").cogroup(queries.groupBy("tree", "block"))
             .applyInPandas(_search_block(top), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, its five most similar ones, to audit neighbourhoods."""
    return nearest_vectors(whole_vectors(read_corpus(spark, data_dir, "embeddings")),
                           F.col("vec_id") % QUERY_STEP == 0)
