"""Removal of passages that an earlier place of the corpus holds word for word.

Every window of ``width`` consecutive words gets a rolling (Rabin-Karp) hash.
Spark brings equal hashes together; the occurrence with the smallest document
id and start stays, all others are marked, and the marked windows of a
document merge into the maximal runs of words that are removed from it.

Most windows occur once and need not travel. Each window picks the run of half its
length with the smallest hash; windows that are equal pick equal runs. So a first pass
over the texts counts the places picked, about a sixth of all, and notes in a table of
fixed size which runs were picked at several. Only windows with such a pick are compared.

Hashes travel packed into arrays, one row for each slice of text and bucket of
hashes. Windows that repeat inside a slice are marked there, so that a passage
that fills much of the corpus reaches its bucket once for each slice only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.staging import group_count
from hirelens.llm.text_arrays import find_words, hash_windows, hash_words, text_buffers, text_slices

WINDOW_WORDS = 20
SCREEN_BITS = 1 << 26
"""Size of the table of repeated runs, 8 MB. When it fills up, more windows travel; the result is the same."""

_PACKED = "bucket int, kind int, ids binary, counts binary, hashes binary, gaps binary"
_FIRSTS, _REPEATS = 0, 1


def _pack_positions(ids: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Places, sorted by document and start, as distinct ids, counts and gaps between starts."""
    edges = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    gaps = np.diff(starts, prepend=0)
    gaps[edges] = starts[edges]
    narrow = np.uint16 if gaps.max(initial=0) < 2**16 else np.uint32
    counts = np.diff(np.r_[edges, len(ids)])
    first = ids[edges]
    return np.diff(first, prepend=0).astype(np.int64).tobytes(), counts.astype(np.uint32).tobytes(), bytes([np.dtype(narrow).itemsize]) + gaps.astype(narrow).tobytes()


def _unpack_positions(ids: bytes, counts: bytes, gaps: bytes) -> tuple[np.ndarray, np.ndarray]:
    first = np.cumsum(np.frombuffer(ids, np.int64))
    counts = np.frombuffer(counts, np.uint32).astype(np.int64)
    steps = np.frombuffer(gaps, np.uint16 if gaps[0] == 2 else np.uint32, offset=1).astype(np.int64)
    sums = np.cumsum(steps)
    edges = np.cumsum(counts) - counts
    before = sums[edges] - steps[edges]
    return np.repeat(first, counts), sums - np.repeat(before, counts)


def _later_ones(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of the windows whose hash also occurs at a smaller (id, start)."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    repeated = order[np.r_[False, same] | np.r_[same, False]]
    ranked = repeated[np.lexsort((starts[repeated], ids[repeated], hashes[repeated]))]
    if not len(ranked):
        return ranked
    groups = np.flatnonzero(np.r_[True, hashes[ranked[1:]] != hashes[ranked[:-1]]])
    first = np.repeat(ranked[groups], np.diff(np.r_[groups, len(ranked)]))
    return ranked[(ids[ranked] != ids[first]) | (starts[ranked] != starts[first])]


def _rows(kind: int, buckets: np.ndarray, ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None) -> dict[str, list]:
    """One packed row for each bucket; places come sorted by document and start."""
    order = np.argsort(buckets, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(buckets[order]) != 0]) if len(order) else order
    rows: dict[str, list] = {name: [] for name in ("bucket", "kind", "ids", "counts", "hashes", "gaps")}
    for part in np.split(order, edges[1:]) if len(order) else []:
        first, counts, gaps = _pack_positions(ids[part], starts[part])
        for name, value in zip(rows, (int(buckets[part[0]]), kind, first, counts, b"" if hashes is None else hashes[part].tobytes(), gaps), strict=True):
            rows[name].append(value)
    return rows


def _batch(rows: dict[str, list]) -> pa.RecordBatch:
    kinds = {"bucket": pa.int32(), "kind": pa.int32()}
    return pa.record_batch({name: pa.array(values, kinds.get(name, pa.binary())) for name, values in rows.items()})


class _Windows(NamedTuple):
    """The windows of a slice of texts: hash, document, start there, and the place and hash of the run picked."""

    hashes: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    picks: np.ndarray
    picked: np.ndarray


def _windows(batch: pa.RecordBatch, width: int) -> Iterator[_Windows]:
    batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(zero_copy_only=False), kind="stable")))
    text, doc_ids = batch.column("text"), batch.column("doc_id").to_numpy(zero_copy_only=False)
    data, offsets = text_buffers(text)
    for low, high in text_slices(text):
        words = find_words(data, offsets[low : high + 1])
        counts = np.maximum(np.diff(words.first) - width + 1, 0)
        total = int(counts.sum())
        if not total:
            continue
        codes = hash_words(words)
        starts = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
        at = starts + np.repeat(words.first[:-1], counts)
        runs = hash_windows(codes, width - width // 2, which=1)
        picks = at + np.lib.stride_tricks.sliding_window_view(runs, width // 2 + 1).argmin(axis=1)[at]
        yield _Windows(hash_windows(codes, width)[at], np.repeat(doc_ids[low:high], counts), starts, picks, runs[picks])


def _collect_picks(width: int, buckets: int):
    """Hashes of the runs picked, each place once, dealt by the part of the screen that they fall in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for windows in _windows(batch, width):
                picked = np.sort(windows.picked[np.unique(windows.picks, return_index=True)[1]])
                # Two of each are enough to tell that it repeats.
                picked = picked[np.r_[True, True, picked[2:] != picked[:-2]][: len(picked)]]
                parts = (picked % np.uint64(SCREEN_BITS)).astype(np.int64) * buckets // SCREEN_BITS
                order = np.argsort(parts, kind="stable")
                edges = np.flatnonzero(np.r_[True, np.diff(parts[order]) != 0])
                yield pa.record_batch({"part": pa.array(parts[order][edges], pa.int32()), "picked": pa.array([part.tobytes() for part in np.split(picked[order], edges[1:])], pa.binary())})

    return run


def _note_repeats(buckets: int):
    """The bytes of one part of the screen in which a bit is set for each run picked at several places."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        picked = np.sort(np.frombuffer(b"".join(table.column("picked").to_pylist()), np.uint64))
        bits = (picked[1:][picked[1:] == picked[:-1]] % np.uint64(SCREEN_BITS)).astype(np.int64)
        first = -(-part * SCREEN_BITS // buckets) // 8
        screen = np.zeros(SCREEN_BITS // buckets // 8 + 2, np.uint8)
        np.bitwise_or.at(screen, bits // 8 - first, np.left_shift(1, bits % 8).astype(np.uint8))
        return pa.table({"first": [first], "screen": pa.array([screen.tobytes()], pa.binary())})

    return run


def _repeated_runs(documents: DataFrame, width: int) -> np.ndarray:
    """The screen of repeated runs: :data:`SCREEN_BITS` bits, however large the corpus is."""
    buckets = min(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), SCREEN_BITS // 4096)
    parts = documents.mapInArrow(_collect_picks(width, buckets), "part int, picked binary").groupBy("part")
    screen = np.zeros(SCREEN_BITS // 8 + 2, np.uint8)
    for row in parts.applyInArrow(_note_repeats(buckets), "first long, screen binary").toLocalIterator():
        piece = np.frombuffer(row.screen, np.uint8)[: len(screen) - row.first]
        screen[row.first : row.first + len(piece)] |= piece
    return screen


def _hash_documents(width: int, buckets: int, screen: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for windows in _windows(batch, width):
                bits = (windows.picked % np.uint64(SCREEN_BITS)).astype(np.int64)
                maybe = screen.value[bits // 8] >> (bits % 8).astype(np.uint8) & 1 == 1
                hashes, ids, starts = windows.hashes[maybe], windows.ids[maybe], windows.starts[maybe]
                later = np.zeros(len(hashes), bool)
                later[_later_ones(hashes, ids, starts)] = True
                yield _batch(_rows(_FIRSTS, (hashes[~later] % np.uint64(buckets)).astype(np.int64), ids[~later], starts[~later], hashes[~later]))
                if later.any():
                    yield _batch(_rows(_REPEATS, ids[later] % buckets, ids[later], starts[later], None))

    return run


def _mark_repeats(buckets: int):
    """Per bucket of hashes: the packed places of all windows to remove, dealt by document."""

    def run(table: pa.Table) -> pa.Table:
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        firsts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for row in table.to_batches():
            for kind, ids, counts, hashes, gaps in zip(*(row.column(name).to_pylist() for name in ("kind", "ids", "counts", "hashes", "gaps")), strict=True):
                places = _unpack_positions(ids, counts, gaps)
                if kind == _REPEATS:
                    kept.append(places)
                else:
                    firsts.append((np.frombuffer(hashes, np.uint64), *places))
        if firsts:
            hashes, ids, starts = (np.concatenate(parts) for parts in zip(*firsts, strict=True))
            later = _later_ones(hashes, ids, starts)
            kept.append((ids[later], starts[later]))
        ids, starts = (np.concatenate(parts) for parts in zip(*kept, strict=True))
        order = np.lexsort((starts, ids))
        return pa.Table.from_batches([_batch(_rows(_REPEATS, ids[order] % buckets, ids[order], starts[order], None))])

    return run


def _cut(text: str | None, starts: np.ndarray, width: int) -> tuple[int, int, bytes, list[list[int]]]:
    """Word count, removed words, what is left, and the removed runs as [first word, word after the last]."""
    words = (text or "").encode().split()
    if not len(starts):
        return len(words), 0, b" ".join(words), []
    starts = np.sort(starts)
    breaks = np.flatnonzero(np.diff(starts) > width)
    runs = np.stack([starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, len(starts) - 1]] + width], axis=1).tolist()
    kept, at = [], 0
    for first, last in runs:
        kept += words[at:first]
        at = last
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept), runs


def _places(marked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Documents and starts of the windows to remove, by document."""
    places = [_unpack_positions(*row.values()) for row in marked.select(["ids", "counts", "gaps"]).to_pylist()]
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids, starts = (np.concatenate(parts) for parts in zip(*places, strict=True))
    order = np.argsort(ids, kind="stable")
    return ids[order], starts[order]


def _cut_all(documents: pa.Table, marked: pa.Table, width: int) -> Iterator[tuple[int, int, bytes, list[list[int]]]]:
    ids, starts = _places(marked)
    doc_ids = documents.column("doc_id").to_numpy()
    low, high = np.searchsorted(ids, doc_ids), np.searchsorted(ids, doc_ids, "right")
    for text, first, last in zip(documents.column("text"), low, high, strict=True):
        yield _cut(text.as_py(), starts[first:last], width)


def _report(width: int):
    def run(documents: pa.Table, marked: pa.Table) -> pa.Table:
        rows = [(n_words, n_removed, hashlib.sha256(kept).hexdigest(), runs) for n_words, n_removed, kept, runs in _cut_all(documents, marked, width)]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        return pa.table([documents.column("doc_id"), *arrays], ["doc_id", "n_words", "n_removed", "kept_sha256", "removed"])

    return run


def _rewrite(width: int):
    def run(documents: pa.Table, marked: pa.Table) -> pa.Table:
        old = documents.column("text")
        new = [kept.decode() if n_removed else text.as_py() for text, (_, n_removed, kept, _) in zip(old, _cut_all(documents, marked, width), strict=True)]
        return pa.table({"text": pa.array(new, pa.string()), "row": documents.column("row")})

    return run


def _marked_windows(documents: DataFrame, width: int, buckets: int) -> DataFrame:
    screen = documents.sparkSession.sparkContext.broadcast(_repeated_runs(documents, width))
    packed = documents.mapInArrow(_hash_documents(width, buckets, screen), _PACKED)
    return packed.groupBy("bucket").applyInArrow(_mark_repeats(buckets), _PACKED).groupBy("bucket")


def find_repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """What to cut from each document: the words of windows that occur earlier in the corpus.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; further columns are ignored.
    Earlier means a smaller ``doc_id``, or the same document and an earlier start; all windows
    are judged on the texts as given. Returns one row per document: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and ``removed`` (the
    runs cut, as first word and the word after the last).

    Null and empty texts, and those of fewer than ``width`` words, lose nothing. Copies keep
    their words in the document with the smallest id only. Rows that repeat a ``doc_id`` with
    the same text are one document: they lose nothing to each other. An empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = group_count(documents) | 1
    dealt = documents.withColumn("bucket", F.pmod("doc_id", F.lit(buckets)).cast("int"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, removed array<array<long>>"
    return dealt.groupBy("bucket").cogroup(_marked_windows(documents, width, buckets)).applyInArrow(_report(width), schema)


def cut_repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents, with all their columns, without what :func:`find_repeated_passages` finds.

    A text that loses words becomes its kept words joined by one space; others stay as they are.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = group_count(texts) | 1
    names = documents.columns
    row = F.struct(*(F.lit(None).cast("string").alias(name) if name == "text" else F.col(name) for name in names))
    dealt = documents.select(F.pmod(F.col("doc_id").cast("long"), F.lit(buckets)).cast("int").alias("bucket"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row.alias("row"))
    schema = f"text string, row {dealt.schema['row'].dataType.simpleString()}"
    cut = dealt.groupBy("bucket").cogroup(_marked_windows(texts, width, buckets)).applyInArrow(_rewrite(width), schema)
    return cut.select(*(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in names))
