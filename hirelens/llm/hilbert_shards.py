"""Shards of documents in the order of a Hilbert curve over their metadata.

Each document is a point: its source, its language and its size, each cut into
sixteen ranks that hold about as many documents. Sorted along the curve,
neighbours are close in all three, so a shard spans narrow ranges of every one
and a reader that filters by any of them can skip most files. Shards are runs of
that order with equal row counts.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.staging import stored

SHARDS = 24
BITS = 4
DIMENSIONS = 3


@lru_cache(maxsize=4)
def hilbert_order(dimensions: int = DIMENSIONS, bits: int = BITS) -> list[int]:
    """Place on the curve of each cell, for cells numbered with ``bits`` bits for each dimension.

    The curve is built level by level: a cube's corners are visited in Gray code order, and each
    corner holds the curve of the level below, turned so that its ends meet its neighbours'.
    """
    def walk(level: int, entry: int, axis: int):
        if not level:
            yield (0,) * dimensions
            return
        corners = 1 << dimensions
        for step in range(corners):
            gray = step ^ step >> 1
            before = 2 * ((step - 1) // 2) if step else 0
            turn = before ^ before >> 1
            trailing = 0 if not step else _trailing_ones(step - 1 if step % 2 == 0 else step) % dimensions
            corner = _rotate(gray, axis + 1, dimensions) ^ entry
            inner_entry = entry ^ _rotate(turn, axis + 1, dimensions)
            for point in walk(level - 1, inner_entry, (axis + trailing + 1) % dimensions):
                yield tuple((corner >> d & 1) << level - 1 | point[d] for d in range(dimensions))

    places = [0] * (1 << dimensions * bits)
    for place, point in enumerate(walk(bits, 0, 0)):
        places[sum(value << bits * d for d, value in enumerate(point))] = place
    return places


def _trailing_ones(value: int) -> int:
    return (~value & value + 1).bit_length() - 1


def _rotate(value: int, by: int, width: int) -> int:
    by %= width
    return (value << by | value >> width - by) & (1 << width) - 1


def _with_rank(points: DataFrame, name: str) -> DataFrame:
    """The text column ``name`` replaced by the sixteenth of all documents in which its whole value begins.

    Running totals are taken over the different values in their order, range by range, so that
    no task needs all of them; nulls come first.
    """
    counts = points.groupBy(name).agg(F.count("*").alias("rows"))
    dealt = stored(counts.repartitionByRange(F.asc_nulls_first(name)).withColumn("range", F.spark_partition_id()), "values")
    # One row for each range.
    sums = dealt.groupBy("range").agg(F.sum("rows").alias("own"))
    sums = sums.select("range", (F.sum("own").over(Window.orderBy("range")) - F.col("own")).alias("earlier"), F.sum("own").over(Window.partitionBy()).alias("total"))
    within = F.sum("rows").over(Window.partitionBy("range").orderBy(F.asc_nulls_first(name))) - F.col("rows")
    rank = F.expr(f"({2**BITS} * (earlier + within)) div total").cast("int")
    ranks = dealt.withColumn("within", within).join(F.broadcast(sums), "range").select(F.col(name).alias("value"), rank.alias("value_rank"))
    return points.join(ranks, F.col(name).eqNullSafe(F.col("value"))).withColumn(name, F.col("value_rank")).drop("value", "value_rank")


def _rank(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts lie below a value; nulls come first."""
    return sum((F.coalesce((value > F.lit(cut)).cast("int"), F.lit(0)) for cut in cuts), F.lit(0))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal all documents to ``shards`` shards of equal row counts, one apart at most.

    ``documents`` needs ``doc_id`` (unique), ``text``, ``lang`` and ``source``; further columns
    are ignored. Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more),
    ``text_crc32``, ``curve`` (the place on the Hilbert curve), ``shard`` (from 0) and ``slot``
    (place in the shard, from 0 without gaps).

    Null texts count as empty; null languages and sources come first in their dimension. With
    fewer documents than shards, some shards stay empty. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    points = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
    )
    points = stored(points, "points")
    steps = [k / 2**BITS for k in range(1, 2**BITS)]
    cuts = points.agg(F.percentile_approx("size", steps, 1000)).first()[0]
    points = stored(_with_rank(_with_rank(points, "source"), "lang"), "ranked-points")

    size_rank = _rank(F.col("size"), sorted(set(cuts or ())))
    cell = F.col("source") + F.col("lang") * 2**BITS + size_rank * 2 ** (2 * BITS)
    cells = hilbert_order()
    ordered = points.withColumn("cell", cell).withColumn("curve", F.get(F.array(*map(F.lit, cells)), F.col("cell")))

    # A cell may hold a large part of all documents: it is numbered in slices no larger than a mean cell.
    rows = {row["curve"]: row["count"] for row in ordered.groupBy("curve").count().collect()}
    mean = sum(rows.values()) // len(cells) + 1
    slices = F.array(*(F.lit(-(-rows.get(place, 1) // mean)) for place in range(len(cells))))
    ordered = ordered.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.get(slices, F.col("curve"))))

    # At most two slices for each cell on average, so their running total is a small task.
    counts = ordered.groupBy("curve", "slice").agg(F.count("*").alias("rows"))
    everything = F.sum("rows").over(Window.partitionBy())
    before = counts.select("curve", "slice", (F.sum("rows").over(Window.orderBy("curve", "slice")) - F.col("rows")).alias("before"), everything.alias("total"))
    place = F.row_number().over(Window.partitionBy("curve", "slice").orderBy("size", "text_crc32", "doc_id"))
    ranked = ordered.withColumn("place", place).join(before, ["curve", "slice"]).withColumn("rank", F.col("before") + F.col("place") - 1)
    # Shard k begins at the rank ceil(k * total / shards).
    shard = F.expr(f"(rank * {shards}) div total")
    ranked = ranked.withColumn("shard", shard.cast("int"))
    slot = F.col("rank") - F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked.select("doc_id", "size", "text_crc32", "curve", "shard", slot.cast("long").alias("slot"))
