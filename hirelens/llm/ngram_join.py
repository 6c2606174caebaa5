"""Similarity join of documents on the Jaccard similarity of their word shingles.

All shingles are put in one order, rare ones first. Two sets of the wanted
similarity then share a shingle within a prefix of each, and share ``m``
shingles once both prefixes are ``m - 1`` longer. Each document picks the ``m``
that costs least by the estimated frequency of its shingles: a document of
common phrases gets a longer prefix and must share more of it before anything
is compared.

Documents are compared through hubs and not pair by pair. A hub is the document
that holds the most repeated shingles around it, usually the original of its
copies. Each document is compared with its hub; those that aren't similar to it,
and those that share enough of their prefix with another hub's group, are
compared with all members of that group. So the copies of one text cost one
comparison each, and no link between two groups is lost.

Documents with equal shingle sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.components import connected_components
from hirelens.llm.staging import group_count, stored
from hirelens.llm.text_arrays import find_words, hash_windows, hash_words, lower_ascii, mix, text_buffers, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 80
"""In hundredths."""

SKETCH_CELLS = 1 << 20
"""Counters for shingle frequencies; 8 MB go to each executor, whatever the corpus."""
SKETCH_PARTS = 128
COMPARE_COST = 10
"""Cost of a candidate that must be compared, in prefix shingles sent."""
LONG_LIST = 100_000
"""Shingles in more documents than this are known to repeat, so their documents needn't meet in one task."""
GROUP_SHINGLES = 2_000_000
"""Shingles of members, and of visitors, that a task compares at a time."""


def _shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a batch: first row, distinct sorted shingles of all its texts, and their bounds per text."""
    text = batch.column("text")
    data, offsets = text_buffers(text)
    for low, high in text_slices(text):
        bounds = offsets[low : high + 1]
        words = find_words(lower_ascii(data[bounds[0] : bounds[-1]]), bounds - bounds[0])
        hashes = hash_words(words)
        shingles = hash_windows(hashes, width)
        sets = []
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if last - first >= width:
                ordered = np.sort(shingles[first : last - width + 1])
                sets.append(ordered[np.r_[True, ordered[1:] != ordered[:-1]]])
            elif last > first:
                sets.append(hash_windows(hashes[first:last], last - first, which=1))
            else:
                sets.append(hashes[:0])
        yield low, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _profile(width: int):
    """Per document its number of shingles and a hash of the set; per task counts of all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_CELLS, np.int64)
        for batch in batches:
            for low, shingles, bounds in _shingle_sets(batch, width):
                counts += np.bincount((shingles % np.uint64(SKETCH_CELLS)).astype(np.int64), minlength=SKETCH_CELLS)
                sizes = np.diff(bounds)
                ids, rows = _set_ids(shingles, bounds), len(sizes)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(low, rows), "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array(ids, mask=sizes == 0), "part": pa.nulls(rows, pa.int32()), "counts": pa.nulls(rows, pa.binary()),
                })
        if counts.any():
            parts = [part.astype(np.uint32).tobytes() for part in np.split(counts, SKETCH_PARTS)]
            none = pa.nulls(SKETCH_PARTS, pa.int64())
            yield pa.record_batch({"doc_id": none, "n_shingles": none, "set_id": none, "part": pa.array(range(SKETCH_PARTS), pa.int32()), "counts": pa.array(parts, pa.binary())})

    return run


def _add_counts(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part.as_py(), np.uint32).astype(np.int64) for part in table.column("counts"))
    return pa.table({"part": table.column("part").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def _frequencies(profiles: DataFrame) -> np.ndarray:
    """How often the shingles of each counter may occur: its count less the mean, and the mean's own spread."""
    parts = profiles.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(_add_counts, "part int, counts binary").collect()
    counts = np.zeros((SKETCH_PARTS, SKETCH_CELLS // SKETCH_PARTS), np.int64)
    for part in parts:
        counts[part["part"]] = np.frombuffer(part["counts"], np.int64)
    mean = counts.mean()
    return np.maximum(counts.ravel() - mean, 0).astype(np.int64) + int(mean**0.5)


def _prefix(shingles: np.ndarray, frequencies: np.ndarray, similarity: int) -> tuple[np.ndarray, int]:
    """The shingles by which a set is found, and how many of them a similar set must share."""
    common = frequencies[(shingles % np.uint64(SKETCH_CELLS)).astype(np.int64)]
    overlap = -(-similarity * len(shingles) // 100)
    shortest = len(shingles) - overlap + 1
    order = np.argsort(common, kind="stable")
    # A longer prefix sends more shingles, but fewer documents reach the matches it asks for: at
    # most the sum of its frequencies divided by them.
    sent = np.arange(shortest, len(shingles) + 1)
    met = np.cumsum(common[order])[shortest - 1 :]
    matches = min(int(np.argmin(sent + met + COMPARE_COST * met / np.arange(1, overlap + 1))) + 1, 65_535)
    return shingles[order[: shortest + matches - 1]], matches


def _prefixes(width: int, similarity: int, frequencies, buckets: int):
    """Prefix shingles packed by bucket; one row per slice of text and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequencies.value
        for batch in batches:
            for _, shingles, bounds in _shingle_sets(batch, width):
                tokens, sets, matches, seen = [], [], [], set()
                for set_id, first, last in zip(_set_ids(shingles, bounds).tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    if last > first and set_id not in seen:
                        seen.add(set_id)
                        prefix, needed = _prefix(shingles[first:last], table, similarity)
                        tokens.append(prefix)
                        sets.append(np.full(len(prefix), set_id, np.int64))
                        matches.append(np.full(len(prefix), needed, np.uint16))
                if not tokens:
                    continue
                token, owner, needed = np.concatenate(tokens), np.concatenate(sets), np.concatenate(matches)
                long = table[(token % np.uint64(SKETCH_CELLS)).astype(np.int64)] > LONG_LIST
                bucket = np.where(long, owner.view(np.uint64), token) % np.uint64(buckets)
                order = np.argsort(bucket + np.uint64(buckets) * long, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order]) != 0) + 1
                parts = np.split(order, np.union1d(cuts, np.flatnonzero(np.diff(long[order])) + 1))
                yield pa.record_batch({
                    "bucket": pa.array([int(bucket[p[0]]) for p in parts], pa.int32()), "long": pa.array([bool(long[p[0]]) for p in parts]),
                    "tokens": pa.array([token[p].tobytes() for p in parts], pa.binary()), "sets": pa.array([owner[p].tobytes() for p in parts], pa.binary()), "matches": pa.array([needed[p].tobytes() for p in parts], pa.binary()),
                })

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """The prefix shingles of a bucket that occur in two different sets or more."""
    kinds = {"tokens": np.int64, "sets": np.int64, "matches": np.uint16}
    rows = [(row["long"], [np.frombuffer(row[name], kind) for name, kind in kinds.items()]) for row in table.to_pylist()]
    # What a common shingle's other documents ask for isn't known here.
    out = [(*arrays, np.ones(len(arrays[0]), np.uint16)) for long, arrays in rows if long]
    if short := [arrays for long, arrays in rows if not long]:
        token, owner, needed = (np.concatenate(part) for part in zip(*short, strict=True))
        order = np.argsort(token)
        same = token[order][1:] == token[order][:-1]
        order = order[np.r_[same, False] | np.r_[False, same]]
        order = order[np.lexsort((owner[order], token[order]))]
        token, owner, needed = token[order], owner[order], needed[order]
        # A set comes from several tasks if its documents do.
        once = np.r_[True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])][: len(token)]
        token, owner, needed = token[once], owner[once], needed[once]
        edges = np.flatnonzero(np.r_[True, token[1:] != token[:-1]][: len(token)])
        counts = np.diff(np.r_[edges, len(token)])
        least = np.repeat(np.minimum.reduceat(needed, edges), counts) if len(edges) else needed
        keep = np.repeat(counts, counts) > 1
        out.append((token[keep], owner[keep], needed[keep], least[keep]))
    token, owner, needed, least = (np.concatenate(part) for part in zip(*out, strict=True))
    return pa.table({"token": token, "set_id": owner, "matches": needed.astype(np.int32), "least": least.astype(np.int32)})


_HUB, _MEMBER, _VISITOR = 0, 1, 2


def _deliver(width: int):
    """The shingles of each document, once for each group that it goes to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, shingles, bounds in _shingle_sets(batch, width):
                places = batch.column("places").slice(low, len(bounds) - 1)
                rows = np.repeat(np.arange(len(places)), pc.list_value_length(places).to_numpy())
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
                fields = places.flatten()
                columns = {name: fields.field(name) for name in ("hub", "block", "part", "role")}
                yield pa.record_batch(columns | {"doc_id": batch.column("doc_id").slice(low).take(pa.array(rows)), "shingles": lists.take(pa.array(rows))})

    return run


def _similar(shared, left, right, similarity: int):
    return 100 * shared >= similarity * (left + right - shared)


def _compare_group(similarity: int):
    """Links within a group, as few as join the same documents; members unlike their hub come with no partner.

    Members meet the hub first. Those unlike it, and all visitors, then meet every member. In a
    group without a hub only the visitors do.
    """

    def run(table: pa.Table) -> pa.Table:
        role, ids = table.column("role").to_numpy(), table.column("doc_id").to_numpy()
        shingles = table.column("shingles").combine_chunks()
        shingles = shingles.chunk(0) if isinstance(shingles, pa.ChunkedArray) else shingles
        sets = [np.asarray(x.values) for x in shingles]
        sizes = np.array([len(x) for x in sets])
        hubs, members, visitors = (np.flatnonzero(role == kind) for kind in (_HUB, _MEMBER, _VISITOR))
        links: list[tuple[int, int | None]] = []
        label = np.arange(len(members))
        if len(hubs):
            hub = hubs[0]
            shared = np.array([np.isin(sets[i], sets[hub], assume_unique=True).sum() for i in members], np.int64)
            near = _similar(shared, sizes[members], sizes[hub], similarity)
            links += [(int(ids[i]), int(ids[hub]) if close else None) for i, close in zip(members, near, strict=True)]
            label[near] = -1
            visitors = np.concatenate([visitors, members[~near]])
        if len(members) and len(visitors):
            tokens, owners = np.concatenate([sets[i] for i in members]), np.repeat(np.arange(len(members)), sizes[members])
            order = np.argsort(tokens, kind="stable")
            tokens, owners = tokens[order], owners[order]
            for visitor in visitors:
                low, high = np.searchsorted(tokens, sets[visitor]), np.searchsorted(tokens, sets[visitor], "right")
                counts = high - low
                places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                shared = np.bincount(owners[places], minlength=len(members))
                found = np.flatnonzero(_similar(shared, sizes[visitor], sizes[members], similarity) & (shared > 0) & (ids[members] != ids[visitor]))
                groups, firsts = np.unique(label[found], return_index=True)
                links += [(int(ids[visitor]), int(ids[members[found[i]]])) for i in firsts]
                if len(groups) > 1:
                    label[np.isin(label, groups)] = groups[0]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _compare(documents: DataFrame, members: DataFrame, visits: DataFrame, with_hub: bool, width: int, similarity: int, group_shingles: int) -> DataFrame:
    """Links between the members of each hub and its visitors; both are ``hub``, ``doc_id``, ``size``.

    Large groups split into blocks of members and parts of visitors, and all blocks meet all parts.
    """
    count = F.ceil(F.sum("size") / group_shingles).cast("int")
    cuts = members.groupBy("hub", "hub_id").agg(count.alias("blocks")).join(visits.groupBy("hub").agg(count.alias("parts")), "hub", "left").fillna(1, ["parts"])
    def spread(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def own(n):
        return F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")

    columns = ["doc_id", "hub", "block", "part", "role"]
    places = members.drop("hub_id").join(cuts, "hub").withColumn("block", own("blocks")).withColumn("part", spread("parts")).withColumn("role", F.lit(_MEMBER)).select(columns)
    places = places.unionByName(visits.join(cuts, "hub").withColumn("part", own("parts")).withColumn("block", spread("blocks")).withColumn("role", F.lit(_VISITOR)).select(columns))
    if with_hub:
        hubs = cuts.withColumnRenamed("hub_id", "doc_id").withColumn("block", spread("blocks")).withColumn("part", spread("parts"))
        places = places.unionByName(hubs.withColumn("role", F.lit(_HUB)).select(columns))
    places = places.groupBy("doc_id").agg(F.collect_list(F.struct("hub", "block", "part", "role")).alias("places"))
    delivered = documents.join(places, "doc_id").mapInArrow(_deliver(width), "hub long, block int, part int, role int, doc_id long, shingles array<long>")
    return stored(delivered.groupBy("hub", "block", "part").applyInArrow(_compare_group(similarity), "a long, b long"), "compared")


def _links(documents: DataFrame, first: DataFrame, postings: DataFrame, width: int, similarity: int, group_shingles: int) -> DataFrame:
    """Links that join every two documents of the wanted similarity, directly or through others."""
    shared = postings.groupBy("set_id").agg(F.count("*").alias("shared"))
    best = postings.join(shared, "set_id").groupBy("token").agg(F.max(F.struct("shared", "set_id")).alias("best"))
    hubs = stored(postings.join(best, "token").groupBy("set_id").agg(F.max("best")["set_id"].alias("hub")), "hubs")

    # Groups with whose other members a document shares enough of its prefix.
    placed = postings.join(hubs, "set_id")
    held = placed.groupBy("token", F.col("hub").alias("other")).agg(F.min("matches").alias("least"), F.count("*").alias("members"))
    met = placed.join(held, "token").where("other < hub or (other = hub and members > 1)").groupBy("set_id", "hub", "other")
    met = met.agg(F.count("*").alias("shared"), F.min(F.least("matches", "least")).alias("needed")).where("shared >= needed")
    met = stored(met.select("set_id", "hub", "other"), "met")

    hub_ids = first.select(F.col("set_id").alias("hub"), F.col("doc_id").alias("hub_id"))
    members = hubs.join(met.select(F.col("other").alias("hub")).distinct(), "hub", "left_semi")
    members = stored(members.join(first, "set_id").join(hub_ids, "hub").select("hub", "hub_id", "doc_id", "size"), "members")
    visits = met.where("other != hub").join(first, "set_id").select(F.col("other").alias("hub"), "doc_id", "size")
    compared = _compare(documents, members, visits, True, width, similarity, group_shingles)

    # A member unlike its hub has met its own block only; the other blocks of large groups remain.
    large = members.groupBy("hub").agg(F.sum("size").alias("total")).where(F.col("total") > group_shingles).select("hub")
    members = members.join(large, "hub", "left_semi")
    alone = members.join(compared.where("b is null").select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi").select("hub", "doc_id", "size")
    if not alone.isEmpty():
        compared = compared.unionByName(_compare(documents, members, alone, False, width, similarity, group_shingles))
    return compared.where("a != b")


def join_similar_documents(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: int = MIN_SIMILARITY, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``similarity`` hundredths or more.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; further columns are ignored.
    A document's set holds its distinct runs of ``width`` words, A to Z in lower case; one of
    fewer words has its whole text as the only element. Returns one row per document:
    ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the smallest ``doc_id``
    reachable through links, its own included.

    Null, empty and blank texts have an empty set and link with nothing, not even with each
    other. Repeated texts are linked. An empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = documents.sparkSession
    profiles = stored(documents.mapInArrow(_profile(width), "doc_id long, n_shingles long, set_id long, part int, counts binary"), "profiles")
    frequencies = spark.sparkContext.broadcast(_frequencies(profiles))
    profiles = profiles.where("doc_id is not null").select("doc_id", "n_shingles", "set_id")

    packed = documents.mapInArrow(_prefixes(width, similarity, frequencies, group_count(documents)), "bucket int, long boolean, tokens binary, sets binary, matches binary")
    postings = packed.groupBy("bucket").applyInArrow(_repeated, "token long, set_id long, matches int, least int")
    postings = stored(postings.distinct(), "postings")
    enough = postings.groupBy("set_id").agg(F.count("*").alias("shared"), F.min(F.least("matches", "least")).alias("needed")).where("shared >= needed")
    postings = stored(postings.join(enough.select("set_id"), "set_id", "left_semi").drop("least"), "postings")

    first = profiles.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    found = stored(first.join(postings.select("set_id").distinct(), "set_id", "left_semi"), "found")
    classes = connected_components(_links(documents, found, postings, width, similarity, group_shingles))
    named = first.join(classes, first["doc_id"] == classes["node"], "left").select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return profiles.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
