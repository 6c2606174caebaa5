"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a shorter first
one. Which lengths share a sequence follows from the histogram of lengths alone:
a linear program over configurations (sets of lengths that fit one sequence) is
solved by multiplicative weights, where each round prices the lengths and finds
the best configurations by a knapsack dynamic program. Its rounded solution is a
short table of runs; every piece then finds its sequence by its rank among the
pieces of its length, wherever it is stored.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.staging import stored

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
STEP = 0.125
"""Share of its scarcest length that a configuration takes in a round, whatever the sequence length."""
PRICE_FALL = 0.3
"""How fast a length's price falls as it is covered. A slow fall keeps short pieces, which fill any gap, for last."""
NEAR_BEST = 0.97
"""Share of the best configuration's price that the others of a round need."""
CACHED_SEGMENTS = 500_000
"""Encoded segments that a Python worker keeps, some 100 MB."""

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANKS = re.compile(r"\s\s")
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_PLAIN = re.compile(r"[\n\x20-\x7e\xa1-\xff]*")


class _Encoder(dict):
    """Ids of text segments, as little-endian 32-bit integers, by what follows a single space.

    A byte-level vocabulary never joins tokens across a space between two words, so words can be
    encoded one by one. Plain Latin words go through a faster library when the file's ids are
    ranks of merges, as that library needs; everything else through the file's own.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        code = dict(zip((chr(x) for x in _byte_characters()), range(256), strict=True))
        assert set(code) == set(ByteLevel.alphabet())
        ranks = {bytes(code[c] for c in token): rank for token, rank in vocabulary.items() if token not in self.special}
        self.fast = tiktoken.Encoding("segments", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, segment: str) -> bytes:
        if _PLAIN.fullmatch(segment) and not any(token in segment for token in self.special):
            ids = self.fast.encode_ordinary(segment)
        else:
            ids = self.library.encode(segment, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_SEGMENTS:
            self.clear()
        self[word] = ids = self.encode(f" {word}")
        return ids

    def ids(self, text: str) -> bytes:
        words = _INNER_SPACE.split(text) if _BLANKS.search(text) else text.split(" ")
        return self.encode(words[0]) + b"".join(map(self.__getitem__, words[1:]))


def _byte_characters() -> list[int]:
    """Code points that stand for the bytes 0 to 255 in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [byte if byte in shown else next(hidden) for byte in range(256)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _pieces(tokenizer: str, length: int, end_token: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer), np.array([end_token], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.ids(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % length or length, total + 1, length)]
                for piece, (start, stop) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)][: 5 + with_ids], names[: 5 + with_ids])

    return run


def _best_configurations(prices: np.ndarray) -> Iterator[Counter]:
    """Sets of lengths that fit one sequence at the highest total price; ``prices[k]`` is that of length k.

    The best one comes first, then others of nearly its price that share no length with those before.
    """
    capacity = len(prices) - 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = best[room - 1 :: -1][:room] + prices[1 : room + 1]
        choice[room] = k = int(values.argmax()) + 1
        best[room] = values[k - 1]
    with_length = prices[1:] + best[capacity - 1 :: -1]
    taken: set[int] = set()
    for first in (np.argsort(-with_length, kind="stable") + 1).tolist():
        if with_length[first - 1] < NEAR_BEST * best[capacity]:
            return
        if prices[first] == 0:
            continue
        lengths, room = Counter([first]), capacity - first
        while room:
            lengths[int(choice[room])] += 1
            room -= int(choice[room])
        lengths = Counter({k: n for k, n in lengths.items() if prices[k] > 0})
        if taken.isdisjoint(lengths):
            taken.update(lengths)
            yield lengths


def _solve_configurations(counts: np.ndarray, step: float) -> list[tuple[float, Counter]]:
    """Configurations and how often to use each so that all lengths are about covered."""
    wanted = counts > 0
    covered = np.zeros(len(counts))
    lengths = np.arange(len(counts))
    # Long pieces have few partners, so a token of theirs is worth up to twice as much.
    worth = lengths * (1 + lengths / (len(counts) - 1))
    used: dict[frozenset, float] = {}
    while (left := wanted & (covered < 1)).any():
        # A length's price falls as it is covered; a full one is worth nothing any more.
        for configuration in _best_configurations(np.where(left, worth * np.exp(-PRICE_FALL * covered), 0)):
            amount = step * min(counts[k] / n for k, n in configuration.items())
            for k, n in configuration.items():
                covered[k] += amount * n / counts[k]
            key = frozenset(configuration.items())
            used[key] = used.get(key, 0) + amount
    return [(amount, Counter(dict(key))) for key, amount in used.items()]


def _longest_first(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """Fill sequences longest piece first, each time with the longest piece that still fits."""
    capacity, left, plan = len(counts) - 1, counts.copy(), []
    present = np.flatnonzero(left).tolist()
    while present:
        configuration, room, at = Counter(), capacity, len(present)
        while (at := bisect_right(present, room, 0, at)) > 0:
            k = present[at - 1]
            if configuration[k] < left[k]:
                configuration[k] += 1
                room -= k
            else:
                at -= 1
        times = int(min(left[k] // n for k, n in configuration.items()))
        plan.append((times, configuration))
        for k, n in configuration.items():
            left[k] -= times * n
        present = [k for k in present if left[k]]
    return plan


def _sequences(plan: list[tuple[int, Counter]]) -> int:
    return sum(times for times, _ in plan)


def _rounded(solution: list[tuple[float, Counter]], counts: np.ndarray, up_from: float) -> list[tuple[int, Counter]]:
    """The full configurations, each used a whole number of times, and what they leave packed longest first."""
    left, plan = counts.copy(), []
    for amount, configuration in sorted(solution, key=lambda x: (-x[0], sorted(x[1].items()))):
        times = int(min(amount + 1 - up_from, *(left[k] // n for k, n in configuration.items())))
        if times and sum(k * n for k, n in configuration.items()) == len(counts) - 1:
            plan.append((times, configuration))
            for k, n in configuration.items():
                left[k] -= times * n
    return plan + _longest_first(left)


def plan_sequences(counts: np.ndarray, step: float = STEP) -> list[tuple[int, Counter]]:
    """How many sequences to fill with which lengths: ``counts[k]`` pieces have length k.

    Covers every piece exactly once. The linear program's solution is rounded down and to the
    nearest whole numbers, and the rounding that needs fewer sequences is the plan.
    """
    solution = _solve_configurations(counts.astype(float), step)
    return min((_rounded(solution, counts, up_from) for up_from in (1, 0.5)), key=_sequences)


def _runs(plan: list[tuple[int, Counter]], capacity: int) -> pd.DataFrame:
    """For each length, runs of ranks: the sequence of the first rank (one more for each further) and the offset."""
    rank, sequence, rows = [0] * (capacity + 1), 0, []
    for times, configuration in plan:
        offset = 0
        for k in sorted(configuration.elements(), reverse=True):
            rows.append((k << 44 | rank[k], sequence, offset))
            rank[k] += times
            offset += k
        sequence += times
    return pd.DataFrame(rows, columns=["key", "sequence", "offset"]).sort_values("key", ignore_index=True)


def _place(runs):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = runs.value
        for batch in batches:
            key = batch["length"].to_numpy() << 44 | batch["rank"].to_numpy()
            at = np.searchsorted(table["key"], key, "right") - 1
            place = table.iloc[at]
            yield batch.drop(columns="rank").assign(sequence_id=place["sequence"].to_numpy() + key - place["key"].to_numpy(), offset=place["offset"].to_numpy())

    return run


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """Place all tokens of all documents in as few sequences of ``length`` tokens as possible.

    ``documents`` needs ``doc_id`` and ``text``; further columns are ignored. ``tokenizer`` is the
    path of a byte-level vocabulary file, readable on every executor. Each document ends with
    ``end_token``. Returns a row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32``, with ``with_ids`` also ``ids`` (as
    little-endian 32-bit integers), ``sequence_id`` and ``offset``, its place there.

    Null and empty texts are the end token alone. Repeated rows are packed as often as they occur.
    Only documents of more than ``length`` tokens are cut. An empty table gives no rows.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = stored(documents.mapInArrow(_pieces(tokenizer, length, end_token, with_ids), schema), "pieces")

    # Ranks within a length: numbered in buckets, so that a common length is no single task.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sums = pieces.groupBy("length", "bucket").count()
    before = sums.select("length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"))
    counts = np.zeros(length + 1, np.int64)
    for row in sums.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    runs = spark.sparkContext.broadcast(_runs(plan_sequences(counts), length))

    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("place", place).join(before, ["length", "bucket"])
    columns = [name for name in pieces.columns if name != "bucket"]
    return ranked.select(*columns, (F.col("before") + F.col("place") - 1).alias("rank")).mapInPandas(_place(runs), schema + ", sequence_id long, offset long")
