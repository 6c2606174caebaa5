"""Choosing documents so that each source gets its share of a training mix.

A document can belong to several sources. Documents are summed by the set of
sources that they belong to; a minimum-cost flow then routes the words of each
set to the quotas of its sources. A first use of a document is free and every
further one costs more than the last, so text repeats only where a source is too
small, and as evenly as it can. The flow is as small as the number of distinct
sets of sources; which documents supply it is decided by a seeded hash.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.staging import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BUCKET_ROWS = 100_000
"""Documents of one source whose words are summed in order by one task, on average."""
WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words that each source should supply to a mix as large as all sources together.

    Sources take the weights in turn, by code point and the null source last. None gets more
    than ``max_repeats`` times its size; what it can't use goes to the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    rest, open_names = float(sum(sizes.values())), names
    while open_names:
        total = sum(weight[name] for name in open_names)
        full = [name for name in open_names if rest * weight[name] / total > max_repeats * sizes[name]]
        if not full:
            return targets | {name: rest * weight[name] / total for name in open_names}
        for name in full:
            targets[name] = float(max_repeats * sizes[name])
        rest -= sum(targets[name] for name in full)
        open_names = [name for name in open_names if name not in targets]
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict[str | None, float], max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each set of sources, so that the quotas are met at least cost.

    Successive cheapest paths from a start node over patterns to sources and an end node; using
    all words of a pattern for the k-th time is an arc of cost k - 1.
    """
    nodes = {"start": 0, "end": 1}
    for key in (*((True, p) for p in patterns), *((False, q) for q in quotas)):
        nodes[key] = len(nodes)
    arcs: list[list] = []  # [to, capacity, cost], each followed by its reverse
    leaving: list[list[int]] = [[] for _ in nodes]

    def connect(a, b, capacity: int, cost: int) -> None:
        for start, end, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving[nodes[start]].append(len(arcs))
            arcs.append([nodes[end], room, price])

    for pattern, words in patterns.items():
        for k in range(max_repeats):
            connect("start", (True, pattern), words, k)
        for source in pattern:
            connect((True, pattern), (False, source), max_repeats * words, 0)
    for source, words in quotas.items():
        connect((False, source), "end", round(words), 0)

    potential = [0] * len(nodes)
    while True:
        distance: dict[int, int] = {0: 0}
        via: dict[int, int] = {}
        queue = [(0, 0)]
        while queue:
            far, node = heapq.heappop(queue)
            if far > distance[node]:
                continue
            for k in leaving[node]:
                to, room, cost = arcs[k]
                longer = far + cost + potential[node] - potential[to]
                if room and longer < distance.get(to, longer + 1):
                    distance[to], via[to] = longer, k
                    heapq.heappush(queue, (longer, to))
        if 1 not in distance:
            break
        farthest = max(distance.values())
        potential = [p + distance.get(node, farthest) for node, p in enumerate(potential)]
        path, node = [], 1
        while node:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= amount
            arcs[k ^ 1][1] += amount
    # The room of an arc's reverse is what flows through the arc.
    return {p: sum(arcs[k][1] for k in leaving[nodes[True, p]] if arcs[k][0] == nodes["start"]) for p in patterns}


def mix_sources(documents: DataFrame, sources: str = "sources", weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often to use each document so that every source comes near its target.

    ``documents`` needs ``doc_id`` (unique), ``text`` and the column named by ``sources``, an
    array of the sources that a document belongs to; further columns are ignored. Returns
    ``doc_id``, ``sources``, ``size`` (words of the text), ``repeats`` (0 to ``max_repeats``) and
    ``targets``, the words wanted from each of its sources. Reruns choose alike.

    A null source is a source of its own. Null, empty and blank texts have no words and aren't
    used. The words taken from a set of sources fall short by less than its shortest document that
    could be used once more. An empty table gives no rows. The distinct sets of sources must fit the driver.
    """
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.sort_array(F.array_distinct(sources)).alias("sources"), words.alias("size"))
    sized = stored(sized, "sized")

    found = sized.groupBy("sources").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    patterns = {tuple(row["sources"]): row["size"] for row in found}
    if not patterns:
        return sized.select("doc_id", "sources", "size", F.lit(0).alias("repeats"), F.array().cast("array<double>").alias("targets"))
    sizes: dict[str | None, int] = {}
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + size
    shared = sum(patterns.values()) / max(sum(sizes.values()), 1)
    targets = {name: target * shared for name, target in share_targets(sizes, weights, max_repeats).items()}
    taken = route_words(patterns, targets, max_repeats)

    plan = [(list(p), *(divmod(taken[p], size) if size else (0, 0)), [targets[source] for source in p]) for p, size in patterns.items()]
    plan = documents.sparkSession.createDataFrame(plan, "sources array<string>, base long, rest long, targets array<double>")
    plan = plan.withColumn("pattern", F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})).drop("sources")
    chosen = sized.withColumn("pattern", F.to_json(F.struct("sources"), {"ignoreNullFields": "false"}))
    # The plan was made on the driver, so it is small enough for every executor; a shuffle by
    # pattern would put all documents of a large source into one task.
    chosen = chosen.join(F.broadcast(plan), "pattern")
    bits = (max(row["rows"] for row in found) // BUCKET_ROWS).bit_length() + 3
    return _choose(chosen, seed, bits).select("doc_id", "sources", "size", "repeats", "targets")


def _choose(documents: DataFrame, seed: int, bits: int) -> DataFrame:
    """Add ``repeats``: ``base``, and one more for documents that together have nearly ``rest`` words.

    Each size class of a pattern gives its share in the order of a seeded hash, so that long and
    short documents are used alike. What is missing then is filled from all unused documents, long
    ones first, until none of them fits. The order is summed in 2 ** ``bits`` ranges of the hash,
    whose number changes no result.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    documents = documents.withColumn("class", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
    documents = documents.withColumn("order", order).withColumn("bucket", F.shiftright(order, 64 - bits))
    group = ["pattern", "class"]
    sums = documents.groupBy(*group, "bucket").agg(F.sum("size").alias("words"))
    before = sums.select(*group, "bucket", (F.sum("words").over(Window.partitionBy(*group).orderBy("bucket")) - F.col("words")).alias("before"), F.sum("words").over(Window.partitionBy(*group)).alias("class_words"), F.sum("words").over(Window.partitionBy("pattern")).alias("all_words"))
    within = F.sum("size").over(Window.partitionBy(*group, "bucket").orderBy("order", "doc_id"))
    placed = documents.withColumn("within", within).join(before, [*group, "bucket"])
    placed = placed.withColumn("upto", F.col("before") + F.col("within"))
    placed = placed.withColumn("extra", (F.col("size") > 0) & (F.col("upto") <= F.col("rest") * (F.col("class_words") / F.col("all_words"))))

    placed = stored(placed.drop("within", "before", "upto", "class_words", "all_words"), "placed")

    missing = placed.groupBy("pattern").agg((F.first("rest") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("missing"))
    spare = placed.where(~F.col("extra") & (F.col("size") > 0)).join(F.broadcast(missing), "pattern").where("size <= missing")
    counts = spare.groupBy("pattern", "size", "bucket").agg(F.count("*").alias("count"), F.first("missing").alias("missing"))
    sizes = counts.groupBy("pattern", "size").agg(F.sum("count").alias("count"), F.first("missing").alias("missing"))
    wanted = stored(sizes.groupBy("pattern").applyInPandas(_fill, "pattern string, size long, wanted long"), "wanted")

    # A row for each size that is used, so small enough for every executor. The last document
    # used of a size tells the others, as they are used in the order of the hash.
    earlier = F.sum("count").over(Window.partitionBy("pattern", "size").orderBy("bucket")) - F.col("count")
    starts = counts.join(F.broadcast(wanted), ["pattern", "size"]).select("pattern", "size", "bucket", "wanted", earlier.alias("earlier"))
    place = F.row_number().over(Window.partitionBy("pattern", "size", "bucket").orderBy("order", "doc_id"))
    ranked = spare.join(F.broadcast(starts.where("earlier < wanted")), ["pattern", "size", "bucket"]).withColumn("place", place)
    last = ranked.where("earlier + place <= wanted").groupBy("pattern", "size").agg(F.max(F.struct("order", "doc_id")).alias("last"))
    filled = placed.join(F.broadcast(last), ["pattern", "size"], "left")
    one_more = F.col("extra") | F.coalesce(F.struct("order", "doc_id") <= F.col("last"), F.lit(False))
    return filled.withColumn("repeats", (F.col("base") + F.when(one_more, 1).otherwise(0)).cast("int"))


def _fill(sizes: pd.DataFrame) -> pd.DataFrame:
    """How many unused documents of each size to use for the missing words of a pattern, long ones first."""
    sizes = sizes.sort_values("size", ascending=False)
    missing, wanted = int(sizes["missing"].iloc[0]), []
    for size, count in zip(sizes["size"].tolist(), sizes["count"].tolist(), strict=True):
        wanted.append(min(count, missing // size))
        missing -= wanted[-1] * size
    sizes = sizes.assign(wanted=wanted)
    return sizes.loc[sizes["wanted"] > 0, ["pattern", "size", "wanted"]]
