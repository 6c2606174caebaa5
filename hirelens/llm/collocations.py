"""Phrases whose words stand together more often than their parts suggest.

The texts form a weighted de Bruijn graph. Its edges are the runs of ``longest``
consecutive words, its nodes the runs one word shorter in which two edges overlap.
Only edges are counted in the texts. What flows through a node gives the count of its
shorter phrase: the sum of its outgoing edges, of which those at the end of a piece
lead to an empty word. Dropping one more word each time gives all shorter counts.

A node that hands most of its flow on to a single edge is compacted into that edge:
the longer phrase then stands for the shorter one.

Words travel as 64-bit hashes that differ between languages. Edges are summed within
each task first and dealt by their first word, those of words too frequent for one
bucket by their first two, so that no word fills a bucket and a repeated passage
reaches it once for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.staging import stored
from hirelens.llm.text_arrays import Words, find_words, hash_words, lower_ascii, mix, read_words, text_buffers, text_slices

LONGEST_PHRASE = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
BUCKET_WORDS = 1_000_000
"""Edges that one bucket holds, on average; words that begin more of them are spread."""
TASK_EDGES = 1_000_000
"""Edges that a task gathers before it sums equal ones."""

_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", 10, 11, 12, 13]] = True
_PARTS_WORDS = _PIECE_ENDS.copy()
_PARTS_WORDS[[9, 32]] = True
_NO_WORD = np.uint64(0)


def _language_seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _hashed_texts(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: its words, their hashes, and the text and the piece that each is in."""
    data, offsets = text_buffers(batch.column("text"))
    langs = batch.column("lang").dictionary_encode()
    seeds = np.array([_language_seed(lang) for lang in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    for low, high in text_slices(batch.column("text")):
        bounds = offsets[low : high + 1]
        words = find_words(data, bounds, _PARTS_WORDS)
        words = words._replace(data=lower_ascii(words.data))
        texts = np.repeat(np.arange(low, high), np.diff(words.first))
        ends = np.cumsum(_PIECE_ENDS[words.data])
        hashes = np.maximum(mix(hash_words(words) ^ seeds[texts]), np.uint64(1))
        # Between two texts there need not be a mark that ends a piece.
        yield words, hashes, texts, (ends[words.starts] if len(words.starts) else words.starts) + texts - low


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, hashes, texts, _ in _hashed_texts(batch):
            distinct, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch({"hash": distinct.view(np.int64), "lang": batch.column("lang").take(pa.array(texts[at])), "word": read_words(words, at), "n": counts})


def _sum_equal(grams: list[np.ndarray], counts: np.ndarray, *order: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Different word runs in ascending order, after ``order``, with the sums of their counts."""
    by = np.lexsort((*grams[::-1], *order))
    grams = [column[by] for column in grams]
    first = np.r_[True, np.any([column[1:] != column[:-1] for column in grams], axis=0)]
    edges = np.flatnonzero(first)
    return [column[edges] for column in grams], np.add.reduceat(counts[by], edges)


def _bucket(grams: list[np.ndarray], buckets: int, spread: np.ndarray) -> np.ndarray:
    key = np.where(np.isin(grams[0], spread), grams[0] ^ mix(grams[1]), grams[0])
    return (mix(key) % np.uint64(buckets)).astype(np.int32)


def _dealt(gathered: list[list[np.ndarray]], buckets: int, spread: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with its different edges and their counts."""
    grams = [np.concatenate(columns) for columns in zip(*gathered, strict=True)]
    gathered.clear()
    grams, counts = _sum_equal(grams, np.ones(len(grams[0]), np.int64), _bucket(grams, buckets, spread))
    dealt = _bucket(grams, buckets, spread)
    edges = np.flatnonzero(np.r_[True, dealt[1:] != dealt[:-1]])
    parts = list(zip(edges, np.r_[edges[1:], len(dealt)], strict=True))
    return pa.record_batch({
        "bucket": pa.array(dealt[edges], pa.int32()),
        "grams": pa.array([b"".join(column[a:b].tobytes() for column in grams) for a, b in parts], pa.binary()),
        "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in parts], pa.binary()),
    })


def _count_edges(longest: int, buckets: int, spread: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[list[np.ndarray]] = []
        size = 0
        for batch in batches:
            for _, hashes, _, pieces in _hashed_texts(batch):
                grams = [hashes]
                for k in range(1, longest):
                    follows = np.zeros(len(hashes), np.uint64)
                    follows[:-k] = np.where(pieces[k:] == pieces[:-k], hashes[k:], _NO_WORD)
                    grams.append(follows)
                gathered.append(grams)
                size += len(hashes)
                if size >= TASK_EDGES:
                    yield _dealt(gathered, buckets, spread)
                    size = 0
        if size:
            yield _dealt(gathered, buckets, spread)

    return run


def _phrases_of_edges(longest: int, least: int, spread: np.ndarray):
    """Per bucket: its frequent phrases, and what the words that are spread over buckets have here."""

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(grams, np.uint64).reshape(longest, -1) for grams in table.column("grams").to_pylist()]
        counts = np.concatenate([np.frombuffer(counts, np.uint32) for counts in table.column("counts").to_pylist()]).astype(np.int64)
        grams, flow = _sum_equal(list(np.concatenate(parts, axis=1)), counts)
        phrases, totals = [], []
        for size in range(longest, 0, -1):
            keep = (grams[size - 1] != _NO_WORD) & (flow >= least)
            if size == 1:
                keep |= np.isin(grams[0], spread)
            phrases.append(np.stack([column[keep] for column in grams[:size]], axis=1).view(np.int64))
            totals.append(flow[keep])
            if size > 1:
                starts = np.flatnonzero(np.r_[True, np.any([column[1:] != column[:-1] for column in grams[: size - 1]], axis=0)])
                grams, flow = [column[starts] for column in grams[: size - 1]], np.add.reduceat(flow, starts)
        sizes = np.concatenate([np.full(len(part), part.shape[1], np.int32) for part in phrases])
        offsets = np.r_[np.int32(0), np.cumsum(sizes, dtype=np.int32)]
        words = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([part.ravel() for part in phrases])))
        return pa.table({"phrase": words, "n": np.concatenate(totals)})

    return run


def _inner_phrases(phrase: Column) -> Column:
    """All shorter runs of two words or more inside a phrase."""
    sizes = F.filter(F.sequence(F.lit(1), F.size(phrase) - 1), lambda size: size > 1)
    return F.flatten(F.transform(sizes, lambda size: F.transform(F.sequence(F.lit(1), F.size(phrase) - size + 1), lambda at: F.slice(phrase, at, size))))


def _weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each candidate with the cut whose parts explain it best, and that cut's score."""
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    left = counts.select(F.col("phrase").alias("first_part"), F.col("n").alias("l"))
    right = counts.select(F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.withColumn("first_part", F.slice("phrase", 1, F.col("k"))).withColumn("rest", F.slice("phrase", F.col("k") + 1, F.size("phrase")))
    # Fifteen digits a count keep both products within the 38 of a decimal.
    exact = "1000000BD * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))"
    scored = cuts.join(left, "first_part").join(right, "rest").withColumn("score", F.expr(exact))
    return scored.groupBy("phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("phrase", "a", "cut.score", "cut.l", "cut.r")


def mine_phrases(
    documents: DataFrame, longest: int = LONGEST_PHRASE, least: int = LEAST_COUNT,
    covered_percent: int = COVERED_PERCENT, top: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """The strongest phrases of two to ``longest`` words in each language.

    ``documents`` needs ``text`` and ``lang``; further columns are ignored. Texts are read in
    lower case (A to Z), cut into pieces at punctuation and line ends, and those into words at
    spaces and tabs. A phrase that occurs ``a`` times, ``least`` at least, scores a² / (l r) in
    millionths, where l and r count the two parts of the cut that gives the lowest score. A
    phrase is left out if a longer one around it has ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``, the first ``top`` of each language by score, count and phrase.

    Null and empty texts have no words; a null language is ``und``. Repeated rows count each
    time. Ties in score and count go by the phrase. An empty table gives no rows. A text is
    held whole by its task, however long.
    """
    texts = documents.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    vocabulary = texts.mapInArrow(_count_words, "hash long, lang string, word string, n long")
    vocabulary = stored(vocabulary.groupBy("hash", "lang", "word").agg(F.sum("n").alias("n")), "vocabulary")
    buckets = (vocabulary.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS + 1
    # There are fewer of these words than buckets.
    frequent = vocabulary.where(F.col("n") > BUCKET_WORDS).select("hash").toPandas()
    spread = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    edges = texts.mapInArrow(_count_edges(longest, buckets, spread), "bucket int, grams binary, counts binary")
    phrases = edges.groupBy("bucket").applyInArrow(_phrases_of_edges(longest, least, spread), "phrase array<long>, n long")
    counts = stored(phrases.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")

    candidates = counts.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    longer = candidates.where(F.size("phrase") > 2).select(F.explode(_inner_phrases(F.col("phrase"))).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    covered = longer.join(candidates, "phrase").where(100 * F.col("longer") >= covered_percent * F.col("a")).select("phrase")
    scored = _weakest_cuts(candidates.join(covered, "phrase", "left_anti"), counts)

    names = vocabulary.where(F.col("n") >= least).select("hash", "lang", "word")
    spelled = scored.select("*", F.posexplode("phrase").alias("at", "hash")).join(names, "hash")
    spelled = spelled.groupBy("phrase", "a", "l", "r", "score", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.word", " "))
    totals = vocabulary.groupBy(F.col("lang").alias("language")).agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, F.col("lang") == F.col("language")).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
