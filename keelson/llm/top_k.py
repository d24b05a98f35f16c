"""Exact top-k search by inner product, with sorted lists and no random access.

For each vector component a block of candidates has one list, sorted by value.
A query reads every list from the end that is better for it. What has been read
bounds each candidate's score from below and above; candidates whose upper bound
lies under the k-th best lower bound cannot qualify. When few are left, the rest
of their scores is resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts of the lists after which bounds are compared.
DEPTHS = (0.75, 0.9, 0.97)


def scaled(vector: str, factor: int = 256) -> F.Column:
    """Components as whole numbers, ``floor(factor * x)``; null for vectors that are null or hold null, NaN or infinity."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query of a block the ids and scores of its best ``k`` candidates, ties to smaller ids."""
    n, width = vectors.shape
    # Whole numbers stay exact in the smaller type while every sum of products fits its digits.
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(width, 1)
    kind = np.float32 if largest < 1 << 24 else np.float64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    for_high, for_low = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    lists = np.sort(vectors, axis=0)
    open_ = np.ones((n, len(queries)), bool)
    for depth in DEPTHS if n > 50 * k else ():
        read = int(n * depth)
        high, low = lists[n - read], lists[read - 1]
        # An unread component is at most the last value read, and at least the far end of its list.
        upper = np.where(vectors >= high, vectors, high) @ for_high + np.where(vectors <= low, vectors, low) @ for_low
        lower = np.where(vectors >= high, vectors, lists[0]) @ for_high + np.where(vectors <= low, vectors, lists[-1]) @ for_low
        # One more place than asked for, as a query may meet itself.
        open_ = upper >= np.partition(lower, n - k - 1, axis=0)[n - k - 1]
        if open_.sum() <= 20 * k * len(queries):
            break
    for at, query in enumerate(queries):
        left = np.flatnonzero(open_[:, at] & (ids != query_ids[at]))
        scores = vectors[left] @ query
        if len(left) > k:
            best = scores >= np.partition(scores, len(left) - k)[len(left) - k]
            left, scores = left[best], scores[best]
        order = np.lexsort((ids[left], -scores))[:k]
        yield query_ids[at], ids[left[order]], scores[order].astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector",
          candidate_block: int = 8192, query_block: int = 2048) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Both inputs hold an id and an array of whole numbers. Blocks of queries meet
    blocks of candidates, each pair in its own task, and each pair returns at
    most ``k`` rows a query. Returns ``query_id, rank, vec_id, score``; equal
    scores rank by smaller id. Rows with a null id or vector take no part, a
    shorter vector counts as filled up with zeros, a query's own id is no
    candidate, and of queries with the same id one is answered. With fewer than
    ``k`` candidates all are returned. Scores are exact below 2**53.
    """
    def valid(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("v")).where("id is not null and v is not null")

    candidates, queries = valid(vectors), valid(queries).groupBy("id").agg(F.min("v").alias("v"))
    n_candidate_blocks = max(1, -(-candidates.count() // candidate_block))
    n_query_blocks = max(1, -(-queries.count() // query_block))

    def in_blocks(df: DataFrame, is_query: bool) -> DataFrame:
        def own(n: int) -> F.Column:
            return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

        def every(n: int) -> F.Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

        q, c = (own(n_query_blocks), every(n_candidate_blocks)) if is_query else (every(n_query_blocks), own(n_candidate_blocks))
        return df.select(q.alias("q"), c.alias("c"), F.lit(is_query).alias("is_query"), "id", "v")

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(block: pa.Table) -> pa.Table:
        is_query, ids = block.column("is_query").to_numpy(), block.column("id").to_numpy()
        lists = block.column("v").combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        matrix = np.zeros((len(ids), int(lengths.max(initial=0))))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        found = [(np.full(len(best), query), best, scores) for query, best, scores
                 in search_block(ids[~is_query], matrix[~is_query], ids[is_query], matrix[is_query], k)]
        return pa.table([np.concatenate(c) if found else np.empty(0, np.int64) for c in zip(*found)] or [[], [], []], schema=schema)

    blocks = in_blocks(candidates, False).unionByName(in_blocks(queries, True))
    partial = blocks.groupBy("q", "c").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
