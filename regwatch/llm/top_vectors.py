"""Exact top-k search by inner product with the threshold algorithm.

A block of vectors is held as one sorted list per dimension. For a query, all
lists are read from their best end in step. Each vector met is scored in full. The
sum of the products at the current depth bounds the score of every vector not yet
met, so reading stops once that bound is below the k-th best score.

Queries read in groups: what one of them meets is scored for all that still read,
in one matrix product a step. A query that has stopped costs nothing further.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
FIRST_DEPTH = 8
GROUP = 512  # queries that read together


def scaled(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector is null or a component is null or not finite."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale)))


def best_of_block(
    ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of a block for each query of a group: place of the query, id and score.

    Ties go to the smaller id, and a query's own id is left out. ``order`` sorts
    each dimension of ``vectors`` upwards.
    """
    dimensions = np.arange(vectors.shape[1])
    reading = np.arange(len(queries))
    met = np.zeros(len(ids), bool)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    kth = np.full(len(queries), -np.inf)
    depth = min(FIRST_DEPTH, len(ids))
    while len(reading):
        asked = queries[reading]
        now = np.full(len(ids), depth == len(ids))
        now[order[:depth, (asked < 0).any(axis=0)]] = True
        now[order[-depth:, (asked > 0).any(axis=0)]] = True
        rows = np.flatnonzero(now & ~met)
        met |= now
        scores = asked @ vectors[rows].T
        scores[query_ids[reading][:, None] == ids[rows]] = -np.inf
        least = kth[reading]
        if len(rows) > k:
            least = np.maximum(least, np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k])
        found, at = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        places, near, worth = (np.concatenate(both) for both in zip(best, (reading[found], ids[rows[at]], scores[found, at]), strict=True))
        ranked = np.lexsort((near, -worth, places))
        places = places[ranked]
        rank = np.arange(len(places)) - np.searchsorted(places, places)
        best = (places[rank < k], near[ranked][rank < k], worth[ranked][rank < k])
        kth[places[rank == k - 1]] = worth[ranked][rank == k - 1]
        if depth == len(ids):
            break
        lowest, highest = vectors[order[depth - 1], dimensions], vectors[order[-depth], dimensions]
        bound = np.minimum(asked, 0) @ lowest + np.maximum(asked, 0) @ highest
        reading = reading[kth[reading] <= bound]
        depth = min(2 * depth, len(ids))
    return best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers in float64, shorter ones filled with zeros."""
    rows = column.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width))
    out[np.repeat(np.arange(len(rows)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = rows.flatten().to_numpy()
    return out


def top_products(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors of highest integer inner product for every row that ``queries`` selects.

    Components are scaled to whole numbers by ``scaled``; vectors for which that is null take
    no part. A query's own id is no candidate. Returns ``query_id``, ``rank`` from
    1, the vector's id as ``vec_id``, and ``score``; ties go to the smaller id.
    Scores are exact while products add up to less than 2**53. A vector shorter than
    another counts as filled up with zeros. Of repeated ids, each row is a candidate,
    and the first vector in order asks.

    Queries and vectors are dealt into blocks, and each block of queries meets each
    block of vectors in a task of its own, so memory is bounded at any size.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), scaled(F.col(vector)).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where("v is not null and id is not null")
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = (max(1, math.ceil(size / block)) for size in sizes)
    dealt = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    left = asked.withColumn("down", dealt(down)).select("id", "v", "down", every(across).alias("across"))
    right = rows.withColumn("across", dealt(across)).select("id", "v", "across", every(down).alias("down"))

    def search(some: pa.Table, block_rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if some.num_rows and block_rows.num_rows:
            longest = max(int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max()) for t in (some, block_rows))
            ids, matrix = block_rows["id"].to_numpy(), _matrix(block_rows["v"], longest)
            asking, asked = some["id"].to_numpy(), _matrix(some["v"], longest)
            order = np.argsort(matrix, axis=0, kind="stable")
            for start in range(0, len(asking), GROUP):
                group = asking[start : start + GROUP]
                places, near, scores = best_of_block(ids, matrix, order, group, asked[start : start + GROUP], k)
                found.append((group[places], near, scores.astype(np.int64)))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    met = left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
