"""Exact top-k search by inner product, over blocks of vectors that are skipped where their bound is too low.

Vectors are put in an order in which similar ones are close, and cut into
blocks.  For each component a block knows its largest and smallest value, so
the sum of the best products is a bound on the score of any vector in it.
Every query visits the blocks from the highest bound down, and stops where the
bound falls below the k-th best score it has.

Vectors are arrays of integers; ``quantized`` makes them from real numbers.
Vectors that are NULL or hold a NULL take no part.  Missing components of
shorter vectors count as 0.  A vector isn't compared with those of its own id;
rows that repeat an id are candidates of their own.  Scores beyond 64 bits
become the largest or smallest number of 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.session import stored

BLOCK_ROWS = 256
#: Vectors in a range, the part of the table that one task searches at a time, and queries that visit it together.
RANGE_ROWS = 16_384
BATCH_QUERIES = 4_096
#: Vectors that are drawn, by a hash of their id, to order the others by and to get first scores from.
SAMPLED_ROWS = 2_048
PIVOTS = 64


def quantized(vector: str | Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; NULL for a vector with a NULL or non-finite component."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * scale)))


def _stack(vectors: list[np.ndarray]) -> np.ndarray:
    """The rows of a matrix from vectors that may differ in length."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, exact."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), dtype=np.int64)
    largest = width * float(np.abs(queries.astype(float)).max()) * float(np.abs(vectors.astype(float)).max())
    if largest < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    if largest < 2**62:
        return queries @ vectors.T
    exact = queries.astype(object) @ vectors.T.astype(object)
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


class Best:
    """The k best (score, id) found so far for each query; of equal scores the smaller id is better."""

    def __init__(self, query_ids: np.ndarray, k: int, floors: np.ndarray):
        self.query_ids, self.k = query_ids, k
        #: A vector with a lower score, or the same score and no smaller id, can't be among the best.
        self.floors, self.floor_ids = floors.copy(), np.full(len(floors), 2**63 - 1)
        self.rows, self.scores, self.ids = (np.empty(0, dtype=np.int64) for _ in range(3))

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of the queries ``rows`` with all vectors ``ids``."""
        floors = self.floors[rows, None]
        better = (scores > floors) | ((scores == floors) & (ids < self.floor_ids[rows, None]))
        at, column = np.nonzero(better & (ids != self.query_ids[rows, None]))
        if not len(at):
            return
        rows_, scores_, ids_ = (
            np.concatenate(pair) for pair in ((self.rows, rows[at]), (self.scores, scores[at, column]), (self.ids, ids[column]))
        )
        # ~score falls as the score rises, and can't overflow.
        order = np.lexsort((ids_, ~scores_, rows_))
        rows_, scores_, ids_ = rows_[order], scores_[order], ids_[order]
        first = np.searchsorted(rows_, rows_)
        place = np.arange(len(rows_)) - first
        full = place == self.k - 1
        self.floors[rows_[full]], self.floor_ids[rows_[full]] = scores_[full], ids_[full]
        kept = place < self.k
        self.rows, self.scores, self.ids = rows_[kept], scores_[kept], ids_[kept]


def search_blocks(queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], best: Best) -> int:
    """Search (ids, vectors) blocks for all queries; the number of (query, block) pairs that had to be scored."""
    highest, lowest = (_stack([extreme(v, axis=0) for _, v in blocks]).astype(float) for extreme in (np.max, np.min))
    width = min(queries.shape[1], highest.shape[1])
    asked, highest, lowest = queries[:, :width].astype(float), highest[:, :width], lowest[:, :width]
    # The largest sum of products that a vector of the block can reach, and a little more for what rounding may hide.
    bounds = np.maximum(asked, 0) @ highest.T + np.minimum(asked, 0) @ lowest.T
    bounds += 1e-12 * (np.abs(asked) @ np.maximum(np.abs(highest), np.abs(lowest)).T)
    order, scored = np.argsort(-bounds, axis=1, kind="stable"), 0
    rows = np.arange(len(queries))
    for turn in range(len(blocks)):
        visited = order[rows, turn]
        going_on = bounds[rows, visited] >= best.floors[rows]
        rows, visited = rows[going_on], visited[going_on]
        if not len(rows):
            break
        scored += len(rows)
        for block in np.unique(visited):
            asking = rows[visited == block]
            ids, vectors = blocks[block]
            best.add(asking, _products(queries[asking], vectors), ids)
    return scored


def _nearby(pivots: np.ndarray) -> Callable[[pd.Series], pd.Series]:
    """Numbers that are equal for vectors with the same two best pivots."""
    def number(vectors: pd.Series) -> pd.Series:
        if not len(pivots) or not len(vectors):
            return pd.Series(np.zeros(len(vectors), dtype=np.int64))
        close = np.argsort(-_products(_stack(list(vectors)), pivots).astype(float), axis=1, kind="stable")[:, :2]
        return pd.Series(close[:, 0] * len(pivots) + close[:, -1])

    return number


def _cut_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted vectors of a range as rows of ``BLOCK_ROWS`` vectors."""
    part = TaskContext.get().partitionId()
    for frame in frames:
        rows = []
        for start in range(0, len(frame), BLOCK_ROWS):
            block = frame.iloc[start: start + BLOCK_ROWS]
            vectors = _stack(list(block["vector"]))
            rows.append((part, block["id"].to_numpy(np.int64).tobytes(), vectors.shape[1], vectors.tobytes()))
        yield pd.DataFrame(rows, columns=["range", "ids", "width", "vectors"])


def _first_floors(sample_ids: np.ndarray, sample: np.ndarray, k: int) -> Callable[[pd.Series, pd.Series], pd.Series]:
    """The k-th best score of each query among the sampled vectors: what it finds at least."""
    def floor(ids: pd.Series, vectors: pd.Series) -> pd.Series:
        floors = np.full(len(ids), -(2**63), dtype=np.int64)
        for start in range(0, len(ids) if len(sample) >= k else 0, BLOCK_ROWS):
            part = slice(start, start + BLOCK_ROWS)
            scores = _products(_stack(list(vectors[part])), sample)
            scores[sample_ids == ids.to_numpy()[part, None]] = -(2**63)
            floors[part] = np.partition(scores, -k, axis=1)[:, -k]
        return pd.Series(floors)

    return floor


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for each query: (query_id, rank, id, score), rank 1 first.

    ``vectors`` and ``queries`` have a long ``id`` and a ``vector`` of longs.
    Both are cut into parts of a bounded size; a task compares one part of the
    queries with one of the vectors.  A query that has fewer than k other
    vectors gets all of them.
    """
    vectors, queries = (t.select("id", "vector").where("forall(vector, x -> x IS NOT NULL)") for t in (vectors, queries))
    # A bounded number of rows.
    sample = vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLED_ROWS).collect()
    sample_ids, sampled = np.array([r.id for r in sample], dtype=np.int64), _stack([np.array(r.vector, dtype=np.int64) for r in sample])

    n_vectors, n_queries = vectors.count(), queries.count()
    ranges = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(n_vectors / RANGE_ROWS))
    near = F.pandas_udf(_nearby(sampled[:PIVOTS]), "long")
    blocks = stored(
        vectors.withColumn("near", near("vector"))
        .repartitionByRange(ranges, "near", "id").sortWithinPartitions("near", "id")
        .mapInPandas(_cut_blocks, "range long, ids binary, width long, vectors binary")
    )
    last_range = blocks.agg(F.max("range")).first()[0]
    batches = max(1, math.ceil(n_queries / BATCH_QUERIES))
    asked = queries.select(
        F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch"), "id", "vector",
        F.pandas_udf(_first_floors(sample_ids, sampled, k), "long")("id", "vector").alias("floor"),
    )
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long")))

    def search(asking: pd.DataFrame, searched: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "id", "score"]
        if asking.empty or searched.empty:
            return pd.DataFrame(columns=columns).astype(np.int64)
        parts = []
        for row in searched.itertuples():
            part_ids = np.frombuffer(row.ids, dtype=np.int64)
            parts.append((part_ids, np.frombuffer(row.vectors, dtype=np.int64).reshape(len(part_ids), row.width)))
        ids = asking["id"].to_numpy(np.int64)
        best = Best(ids, k, asking["floor"].to_numpy(np.int64))
        search_blocks(_stack(list(asking["vector"])), parts, best)
        return pd.DataFrame({"query_id": ids[best.rows], "id": best.ids, "score": best.scores})

    found = (
        asked.withColumn("range", every(last_range or 0)).groupBy("range", "batch")
        .cogroup(blocks.withColumn("batch", every(batches - 1)).groupBy("range", "batch"))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
