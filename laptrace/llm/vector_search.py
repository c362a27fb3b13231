"""Nearest vectors by inner product with a forest of sorted hash strings.

The index is dealt into shards of bounded size.  In a shard, each tree sorts the vectors by a long string of random
hyperplane bits.  A query descends every tree to its longest matching prefix, then all trees step up together, one bit at
a time, until enough vectors share the prefix in some tree; these are scored exactly.  Every vector is in some shard and
every query visits all shards, in blocks, so recall does not change with the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from laptrace.llm.vector_duplicates import usable_vector

NEAREST = 20
SHARD_ROWS = 16_384
QUERY_ROWS = 2_048
TREES = 12
BITS = 24
CANDIDATE_SHARE = 1.0  # of a shard, counted over all trees with repeats; at least ``LEAST_CANDIDATES``
LEAST_CANDIDATES = 2_000
QUERIES_TOGETHER = 32  # queries whose candidates are scored in one product


class HashForest:
    """Sorted arrays of hash strings over one shard of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        # One more coordinate gives all vectors the same length, so that the angle to a query follows the inner product.
        squares = (vectors ** 2).sum(axis=1)
        self.planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1] + 1, TREES * BITS))
        keys = self._keys(np.hstack([vectors, np.sqrt(squares.max() - squares)[:, None]]))
        self.order = np.argsort(keys, axis=1)
        self.keys = np.take_along_axis(keys, self.order, axis=1)

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1))).T

    def search(self, queries: np.ndarray, own: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and inner products of the best candidates of each query, without the row whose id is the query's own."""
        wanted = max(LEAST_CANDIDATES, int(CANDIDATE_SHARE * len(self.ids)))
        keys = self._keys(np.hstack([queries, np.zeros((len(queries), 1))]))
        low, high = np.zeros((TREES, len(queries)), np.int64), np.zeros((TREES, len(queries)), np.int64)
        open_queries = np.arange(len(queries))
        for up in range(BITS + 1):  # all trees give up one more bit of the prefix at a time
            for tree in range(TREES):
                prefix = keys[tree, open_queries] >> up << up
                low[tree, open_queries] = np.searchsorted(self.keys[tree], prefix)
                high[tree, open_queries] = np.searchsorted(self.keys[tree], prefix + (1 << up))
            open_queries = open_queries[(high - low)[:, open_queries].sum(axis=0) < wanted]
            if not len(open_queries):
                break
        found = []
        for first in range(0, len(queries), QUERIES_TOGETHER):
            block = slice(first, first + QUERIES_TOGETHER)
            near = np.zeros((len(queries[block]), len(self.ids)), bool)
            for tree in range(TREES):
                for row, (start, end) in enumerate(zip(low[tree, block], high[tree, block])):
                    near[row, self.order[tree, start:end]] = True
            near &= self.ids != own[block, None]
            some = np.flatnonzero(near.any(axis=0))  # candidates of any of these queries, read once for all of them
            products = queries[block] @ self.vectors[some].T
            for query, own_candidates, product in zip(queries[block], near[:, some], products):
                at, rough = some[own_candidates], product[own_candidates]
                if len(at) > count:  # rounding may reorder near ties, so these are kept for the exact sums
                    least = np.partition(rough, len(at) - count)[len(at) - count]
                    at = at[rough >= least - 1e-9 * max(1.0, abs(least))]
                exact = (self.vectors[at] * query).sum(axis=1)
                best = np.lexsort([self.ids[at], -exact])[:count]
                found.append((self.ids[at[best]], exact[best]))
        return found


def _search_block(index: pa.Table, queries: pa.Table) -> pa.Table:
    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["vec_id"].to_numpy(), np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(table), -1)

    rows: list[tuple] = []
    if len(index) and len(queries):
        own, vectors = read(queries)
        for query, (ids, scores) in zip(own, HashForest(*read(index)).search(vectors, own, NEAREST)):
            rows += zip([query] * len(ids), ids, scores)
    columns = list(zip(*rows)) or [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, embeddings = batch.columns
        pairs = zip(ids.to_pylist(), embeddings.to_numpy(zero_copy_only=False))  # an array for each row, not a list of Python numbers
        rows = [(i, len(v), v.tobytes()) for i, e in pairs if (v := usable_vector(e)) is not None]
        ids, sizes, data = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(data, pa.binary())],
                                         ["vec_id", "size", "vector"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``NEAREST`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Both take ``vec_id`` and ``embedding``; other columns are ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties to the smaller id.  A query never finds rows with its own id.  Null ids and vectors that are null, empty,
    zero or have null or non-finite components take no part; vectors are compared with those of equal length.  Repeated rows
    of the index may each be found.
    """
    kind = "vec_id long, size long, vector binary"
    index, asked = (f.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(_usable, kind) for f in (vectors, queries))
    shards, blocks = (max(1, -(-f.count() // rows)) for f, rows in ((vectors, SHARD_ROWS), (queries, QUERY_ROWS)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = index.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("block", every(blocks))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", every(shards))
    found = index.groupBy("size", "shard", "block").cogroup(asked.groupBy("size", "shard", "block")).applyInArrow(
        _search_block, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")
