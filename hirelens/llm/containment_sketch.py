"""Small fingerprints of texts that tell how much of one text is in another.

A sketch holds every word-shingle hash of a text below a fixed share of the hash
range. As the threshold is the same for all texts, a sketch grows with its text, the
sketch of two texts together is the union of theirs, and the share of a short text's
hashes found in a long one's estimates containment without bias, whatever their sizes.

All of it is column expressions, so it runs inside the JVM beside the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
ONE_HASH_IN = 8
"""A sketch keeps one shingle hash in this many, on average."""


def _threshold(one_in: int) -> int:
    return -(2**63) + 2**64 // one_in - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, although ``use`` names it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _thinned(hashes: Column, one_in: int) -> Column:
    """Hashes up to the threshold in ascending order; without any, the smallest one."""
    kept = F.filter(hashes, lambda value: value <= F.lit(_threshold(one_in)))
    smallest = F.filter(F.array(F.array_min(hashes)), lambda value: value.isNotNull())
    return _once(kept, lambda kept: F.when(F.size(kept) > 0, F.array_sort(F.array_distinct(kept))).otherwise(smallest))


def sketch_text(text: Column, width: int = SHINGLE_WORDS, one_in: int = ONE_HASH_IN) -> Column:
    """The sketch of a text: ascending hashes of its runs of ``width`` words, in lower case.

    A text of fewer words is one run. A text too short to have a hash below the threshold
    keeps its smallest one, so only texts without a word, and null, have an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    coded = F.transform(words, lambda word: F.xxhash64(word))

    def runs(coded: Column) -> Column:
        starts = F.sequence(F.least(F.size(coded), F.lit(1)), F.greatest(F.size(coded) - (width - 1), F.least(F.size(coded), F.lit(1))))
        return F.transform(F.filter(starts, lambda at: at > 0), lambda at: F.xxhash64(F.slice(coded, at, width)))

    return _once(_once(coded, runs), lambda hashes: _thinned(hashes, one_in))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller sketch's text that the other text holds, from 0 to 1.

    Two texts without words are alike (1); one without words is in no other (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def merge_sketches(sketches: DataFrame, *keys: str, one_in: int = ONE_HASH_IN) -> DataFrame:
    """One sketch for each group of ``sketches``: that of all its texts together.

    Equal hashes of a group are dropped before they move. A group of texts without words
    has an empty sketch.
    """
    hashes = sketches.select(*keys, F.explode_outer("sketch").alias("hash")).distinct()
    return hashes.groupBy(*keys).agg(F.collect_list("hash").alias("hashes")).select(*keys, _thinned(F.col("hashes"), one_in).alias("sketch"))


def sketch_documents(documents: DataFrame, width: int = SHINGLE_WORDS, one_in: int = ONE_HASH_IN) -> DataFrame:
    """All columns of ``documents`` and ``sketch``, made of ``text`` by :func:`sketch_text`.

    Every text is read whole. Equal texts have equal sketches. A column named ``sketch`` is
    replaced; an empty table stays empty.
    """
    return documents.withColumn("sketch", sketch_text(F.col("text").cast("string"), width, one_in))


def as_fingerprint(sketch: Column) -> Column:
    """A sketch as text: sixteen hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""))
