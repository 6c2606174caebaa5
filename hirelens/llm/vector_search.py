"""Exact search for the vectors with the highest inner product, by the threshold algorithm.

Vectors are dealt into blocks, and each block keeps a list per dimension, sorted by
value. For a query the lists are read from their best end, a stretch at a time, and
every vector met is scored in full. The values reached so far bound the score of all
vectors not met yet: once that bound is below the k-th best score, the rest of the
block is left unread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.staging import stored
from hirelens.llm.vectors import as_matrix, is_usable

NEIGHBOURS = 5
LEVELS = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 512
FIRST_DEPTH = 32


def _best(query: np.ndarray, own_id: int, ids: np.ndarray, values: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the k best vectors of a block; ids ascend."""
    rows = len(ids)
    dimensions = np.arange(len(query))
    up = query < 0
    met = np.zeros(rows, bool)
    scores = np.full(rows, -np.inf)
    depth, read = min(FIRST_DEPTH, rows), 0
    while True:
        stretch = np.concatenate([lists[read:depth, up].ravel(), lists[rows - depth : rows - read, ~up].ravel()])
        fresh = np.zeros(rows, bool)
        fresh[stretch] = True
        fresh = np.flatnonzero(fresh & ~met)
        met[fresh] = True
        scores[fresh] = values[fresh] @ query
        scores[ids == own_id] = -np.inf
        if depth == rows or met.all():
            break
        if rows > k:
            reached = values[np.where(up, lists[depth - 1], lists[rows - depth]), dimensions]
            # An unmet vector of equal score could still have the smaller id.
            if np.partition(scores, rows - k)[rows - k] > reached @ query:
                break
        read, depth = depth, min(4 * depth, rows)
    least = np.partition(scores, rows - k)[rows - k] if rows > k else -np.inf
    found = np.flatnonzero((scores >= least) & (scores > -np.inf))
    found = found[np.argsort(-scores[found], kind="stable")][:k]
    return found, scores[found]


def _search_block(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = np.asarray(table.column("asks"))
        order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
        ids = table.column("vec_id").to_numpy()[order]
        asks, all_values = asks[order], as_matrix(table.column("vector"), np.float64)[order]
        stored_ids, values = ids[~asks], all_values[~asks]
        found = []
        if len(values):
            lists = np.argsort(values, axis=0)
            for query_id, query in zip(ids[asks].tolist(), all_values[asks], strict=True):
                rows, scores = _best(query, query_id, stored_ids, values, lists, k)
                found += [(query_id, vec_id, int(score)) for vec_id, score in zip(stored_ids[rows].tolist(), scores, strict=True)]
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def search_vectors(embeddings: DataFrame, is_query: Column, k: int = NEIGHBOURS, levels: int = LEVELS) -> DataFrame:
    """The ``k`` best matches of each query among all other vectors.

    ``embeddings`` needs ``vec_id`` (unique, not null) and ``embedding``; further columns are
    ignored. Components become whole numbers, floor(levels * x), and the score is their inner
    product. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties going to the
    smaller ``vec_id``; fewer than ``k`` rows where there are fewer other vectors.

    Null and empty vectors and those with a null or non-finite component take no part. Vectors of
    different lengths aren't compared. An empty table gives no rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(is_usable("vector")).withColumn("vector", F.transform("vector", lambda x: F.floor(x * levels)))
    rows = stored(rows.withColumn("dimensions", F.size("vector")), "levels")

    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = total // BLOCK_ROWS + 1, asking // QUERY_ROWS + 1
    def spread(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    columns = ["dimensions", "block", "part", "vec_id", "asks", "vector"]
    candidates = rows.withColumn("asks", F.lit(False)).withColumn("block", own(blocks)).withColumn("part", spread(parts))
    queries = rows.where("asks").withColumn("part", own(parts)).withColumn("block", spread(blocks))
    found = candidates.select(columns).unionByName(queries.select(columns)).groupBy("dimensions", "block", "part").applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
