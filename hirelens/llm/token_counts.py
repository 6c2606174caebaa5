"""Token counts of whole texts without encoding most of their words.

Pieces of the vocabulary never reach across the end of a word, so a text has as
many tokens as its words have one by one. A table with the counts of frequent
words goes to every executor; each Python worker encodes the other words itself
and remembers them. Words are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_LIMIT = 4096
SAMPLE_DOCUMENTS = 2_000
"""Documents that the table of frequent words is taken from. It only saves time: no count depends on it."""
FREQUENT_WORDS = 50_000
CACHED_WORDS = 1_000_000
"""Further words that a Python worker remembers, some 100 MB."""

_WORD_END = re.compile(r"(?<=[^ ]) ")


@lru_cache(maxsize=2)
def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _split(text: str) -> list[str]:
    """Words without the space that begins each; further spaces stay with the next word."""
    text = text.replace("▁", " ")  # the vocabulary's own sign for a space
    return _WORD_END.split(text) if "  " in text or text.startswith(" ") else text.split(" ")


class _Counts(dict):
    """Tokens of each word: the shared table first, then the worker's own memory."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent, self.model = frequent, _model(path)

    def __missing__(self, word: str) -> int:
        if len(self) >= len(self.frequent) + CACHED_WORDS:
            self.clear()
            self.update(self.frequent)
        # A trailing space is a token of its own, but no text for the model.
        self[word] = count = len(self.model.encode(word)) if word else 1
        return count

    def total(self, text: str | None) -> int:
        return sum(map(self.__getitem__, _split(text))) if text else 0


_WORKER: dict[tuple[str, int], _Counts] = {}


def _frequent_words(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(_split(text.as_py() or ""))
        yield pa.record_batch({"word": pa.array([word for word, _ in seen.most_common(limit)], pa.string())})

    return run


def _count(path: str, frequent, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (path, frequent.id if hasattr(frequent, "id") else 0)
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = _Counts(path, frequent.value)
        counts = _WORKER[key]
        for batch in batches:
            totals = [counts.total(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                "n_tokens": pa.array(totals, pa.int64()), "over_limit": pa.array([n > limit for n in totals], pa.bool_()),
            })

    return run


def count_tokens(documents: DataFrame, model: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of each whole text by a sentencepiece vocabulary: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``documents`` needs ``doc_id`` and ``text``; further columns are ignored. ``model`` is the
    path of a model file whose pieces start at spaces, readable on every executor. Null and empty
    texts have no bytes and no tokens. Repeated rows are counted each. An empty table gives no rows.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    sample = documents.select("text").limit(SAMPLE_DOCUMENTS).mapInArrow(_frequent_words(FREQUENT_WORDS), "word string")
    words = sorted({row["word"] for row in sample.collect()} - {""})
    counts = [len(ids) for ids in _model(model).encode(words, num_threads=1)] if words else []
    frequent = spark.sparkContext.broadcast(dict(zip(words, counts, strict=True)))
    return documents.mapInArrow(_count(model, frequent, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
