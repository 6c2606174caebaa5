"""Near-duplicate embeddings by locality-sensitive hashing for Euclidean distance.

Unit vectors of a high cosine are close in space. Each of several tables projects
them on random directions, cuts the projections into cells of one width and puts
vectors with the same cells into one bucket (a p-stable hash). Vectors that meet
in a bucket are compared exactly. A pair counts in the first table where it meets,
so nothing has to be gathered to tell pairs apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.components import connected_components
from hirelens.llm.staging import stored
from hirelens.llm.text_arrays import mix
from hirelens.llm.vectors import as_matrix, is_usable

MIN_COSINE = 0.98
TABLES = 16
PROJECTIONS = 8
CELL_WIDTH = 1.5
"""Two unit vectors of cosine 0.98 lie 0.2 apart: they share all cells of a table with probability 0.4."""
BLOCK_ROWS = 4096


def _bucket_keys(tables: int, projections: int, width: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dimensions").to_numpy()
            keys = np.zeros((len(sizes), tables), np.uint64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                vectors = as_matrix(batch.column("vector").take(pa.array(rows)), np.float64)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                random = np.random.default_rng((seed, size))
                directions = random.standard_normal((size, tables * projections))
                cells = np.floor(vectors @ directions / width + random.random(tables * projections)).astype(np.int64)
                cells = cells.view(np.uint64).reshape(len(rows), tables, projections)
                key = mix(np.arange(tables, dtype=np.uint64) + np.uint64(size << 16))[None, :]
                for k in range(projections):
                    key = mix(key ^ cells[:, :, k])
                keys[rows] = key
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * tables, pa.int32()), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("id", "label", "copies", "vector")), lists], ["id", "label", "copies", "vector", "keys"])

    return run


def _compare_blocks(min_cosine: float):
    """Links of each vector within one pair of blocks, and few enough of them to join what is linked."""

    def run(table: pa.Table) -> pa.Table:
        number, a, b = (table.column(name)[0].as_py() for name in ("table", "a", "b"))
        ids, copies, block = (table.column(name).to_numpy() for name in ("id", "copies", "block"))
        vectors, keys = as_matrix(table.column("vector"), np.float64), as_matrix(table.column("keys"), np.int64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        pairs = []
        for at in range(0, len(left), 512):
            rows = left[at : at + 512]
            i, j = np.nonzero(vectors[rows] @ vectors[right].T >= min_cosine)
            i, j = rows[i], right[j]
            if a == b:
                i, j = i[i < j], j[i < j]
            if number:
                met = np.zeros(len(i), bool)
                for earlier in range(number):
                    met |= keys[i, earlier] == keys[j, earlier]
                i, j = i[~met], j[~met]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            pairs.append((i, j))
        i, j = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (label[:0], label[:0])
        while (label[i] != label[j]).any():
            low = np.minimum(label[i], label[j])
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
            label = label[label]
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "peer": ids[label[found]]})

    return run


def link_near_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, projections: int = PROJECTIONS, width: float = CELL_WIDTH, seed: int = 0,
) -> DataFrame:
    """Links between vectors of one label with a cosine of ``min_cosine`` or more.

    ``embeddings`` needs ``vec_id`` (unique, not null), ``embedding`` and ``label``; further
    columns are ignored. Returns one row per vector: ``vec_id``, ``n_links`` (vectors linked to it
    directly), ``component_id`` (smallest ``vec_id`` reachable by links, its own included) and
    ``kept``, true for the vector that stands for its component.

    No link is reported below ``min_cosine``; a pair just above it is missed with a probability
    of about (1 - p) ** tables, where p is the chance to share one bucket. Vectors without a label,
    null, empty or zero vectors and those with a null or non-finite component have no links.
    Vectors of different lengths aren't compared. An empty table gives no rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label"))
    usable = is_usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = rows.select("vec_id", F.when(usable, F.xxhash64("label", "vector")).alias("same"), F.when(usable, F.col("vector")).alias("vector"), "label")

    # Equal vectors are one from here on.
    distinct = rows.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    first = rows.join(distinct.select(F.col("id").alias("vec_id"), "copies"), "vec_id")
    first = first.select(F.col("vec_id").alias("id"), "label", "copies", "vector", F.size("vector").alias("dimensions"))
    vectors = stored(first.mapInArrow(_bucket_keys(tables, projections, width, seed), "id long, label string, copies long, vector array<double>, keys array<long>"), "vectors")

    places = vectors.select("id", "label", F.posexplode("keys").alias("table", "key"))
    shared = places.groupBy("label", "table", "key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    placed = places.join(shared, ["label", "table", "key"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("id", "label", "table", "key", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    compared = placed.join(vectors.drop("label"), "id").groupBy("label", "table", "key", "a", "b").applyInArrow(_compare_blocks(min_cosine), "id long, links long, peer long")
    compared = stored(compared, "compared")

    classes = connected_components(compared.where("id != peer").select("id", "peer"))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = rows.select("vec_id", "same").join(named, "same", "left")
    result = result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
