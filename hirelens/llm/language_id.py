"""Languages of texts, word by word, by a linear-chain conditional random field.

Each word scores every language by its n-grams, its first and last characters and
by whether a lexicon of frequent words holds it. Learned transitions between the
languages of neighbouring words settle the rest, so that a short or shared word
follows its surroundings while a quoted sentence keeps its own language. A text
gets the language that most of its words have.

All texts of a slice form one chain that starts afresh at each text. It is cut
into stretches of equal length: forward-backward runs over all stretches at once,
and the exact state at their edges comes from the products of their matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.text_arrays import find_words, hash_words, lower_ascii, text_buffers, text_slices

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 500
"""Labelled documents of each language to learn from, about."""
SAMPLE_STRETCHES = 10
STRETCH_CHARACTERS = 1_000
"""Of a longer labelled text, this many stretches of this length are learned, one from each part of it."""
LEAST_SHARE = 0.3
"""Share of a text's words that its main language needs. Texts in one or two languages lie above, also unclear ones."""
LEXICON_WORDS = 20_000
TABLE_BITS = 16
SLICE_BYTES = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Tagger:
    """Weights of features for each language, and of one language after another."""

    languages: list[str]
    lexicon: np.ndarray
    grams: np.ndarray
    affixes: np.ndarray
    words: np.ndarray
    transitions: np.ndarray


@dataclass
class _Features:
    """Table rows of each byte's n-gram, and of each word's affixes and lexicon entry."""

    grams: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    affixes: np.ndarray
    entries: np.ndarray
    first: np.ndarray
    letters: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> _Features:
    words = find_words(lower_ascii(data[offsets[0] : offsets[-1]]), offsets - offsets[0])
    # One blank on either side, so that n-grams at the edge of a word differ from inner ones.
    blank = words.data <= 32
    padded = np.full(len(blank) + 6, 32, np.uint32)
    padded[3:-3][~blank] = words.data[~blank]
    mask = np.uint32((1 << TABLE_BITS) - 1)

    def code(places, width: int, salt: int) -> np.ndarray:
        value = np.full(len(places) if isinstance(places, np.ndarray) else len(blank), salt, np.uint32)
        for k in range(width):
            part = padded[places + k] if isinstance(places, np.ndarray) else padded[places + k : places + k + len(blank)]
            value = (value ^ part) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
        return value & mask

    grams = code(2, 3, 1)
    affixes = np.stack([code(words.starts + 3, 2, 2), code(words.starts + 3, 4, 3), code(words.ends + 1, 2, 4), code(words.ends - 1, 4, 5)], axis=1)
    hashes = hash_words(words)
    entries = np.searchsorted(lexicon, hashes)
    known = lexicon[np.minimum(entries, len(lexicon) - 1)] == hashes if len(lexicon) else np.zeros(len(hashes), bool)
    letters = np.concatenate([[0], np.cumsum(_LETTER[words.data])])
    return _Features(grams, words.starts, words.ends, affixes, np.where(known, entries, len(lexicon)), words.first, letters[words.ends] > letters[words.starts])


def _emissions(model: Tagger, features: _Features) -> np.ndarray:
    sums = np.zeros((len(features.grams) + 1, len(model.languages)))
    np.cumsum(model.grams[features.grams], axis=0, out=sums[1:])
    scores = sums[features.ends] - sums[features.starts] + model.words[features.entries]
    for k in range(features.affixes.shape[1]):
        scores += model.affixes[features.affixes[:, k]]
    return scores


def forward_backward(scores: np.ndarray, transitions: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place of a chain, and expected counts of each transition.

    ``scores`` and ``transitions`` are logarithms; where ``fresh`` is set a new sequence begins.
    """
    places, labels = scores.shape
    width = max(int(places**0.5), 1)
    count = -(-places // width)
    weight = np.ones((count * width, labels))
    weight[:places] = np.exp(scores - scores.max(axis=1, keepdims=True))
    begins = np.ones(count * width, bool)
    begins[:places] = fresh
    weight, begins = weight.reshape(count, width, labels), begins.reshape(count, width, 1)
    moves = np.exp(transitions - transitions.max())

    product = np.broadcast_to(np.eye(labels), (count, labels, labels))
    for k in range(width):
        start = begins[:, k, :, None]
        product = np.where(start, product.sum(axis=2, keepdims=True), product @ moves) * weight[:, k, None, :]
        product = product / product.max(axis=(1, 2), keepdims=True)
    entry, leave = np.ones((count, labels)), np.ones((count, labels))
    for k in range(1, count):
        state = entry[k - 1] @ product[k - 1]
        entry[k] = state / state.sum()
    for k in range(count - 2, -1, -1):
        state = product[k + 1] @ leave[k + 1]
        leave[k] = state / state.sum()

    before, ahead = np.empty_like(weight), np.empty_like(weight)
    state = entry
    for k in range(width):
        before[:, k] = arrive = np.where(begins[:, k], 1.0 / labels, state @ moves)
        state = arrive * weight[:, k]
        state = state / state.sum(axis=1, keepdims=True)
    state = leave
    for k in range(width - 1, -1, -1):
        ahead[:, k] = state
        state = state * weight[:, k]
        state = np.where(begins[:, k], state.sum(axis=1, keepdims=True), state @ moves.T)
        state = state / state.max(axis=1, keepdims=True)
    right = (weight * ahead).reshape(-1, labels)[:places]
    joint = before.reshape(-1, labels)[:places] * right
    chance = joint / joint.sum(axis=1, keepdims=True)

    # Pairs of neighbours: what arrives from each label before, times what fits from here on.
    inner = ~fresh[1:]
    left = (before * weight).reshape(-1, labels)[: places - 1][inner]
    right = right[1:][inner]
    total = ((left @ moves) * right).sum(axis=1, keepdims=True)
    return chance, moves * ((left / total).T @ right)


def learn_tagger(texts: list[str], languages: list[str], seed: int = 0, passes: int = 4, rate: float = 0.3) -> Tagger:
    """Fit a tagger to texts of known languages.

    Texts of one language say nothing about changes between languages, so the training chains
    are made of stretches of different texts, 5 to 100 words long.
    """
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    column = pa.array(texts, pa.large_string())
    data, offsets = text_buffers(column)
    hashes = hash_words(find_words(lower_ascii(data[offsets[0] : offsets[-1]]), offsets - offsets[0]))
    known, counts = np.unique(hashes, return_counts=True)
    lexicon = np.sort(known[np.argsort(-counts, kind="stable")][:LEXICON_WORDS])
    size, labels = 1 << TABLE_BITS, len(names)
    model = Tagger(names, lexicon, *(np.zeros((rows, labels)) for rows in (size, size, len(lexicon) + 1)), np.zeros((labels, labels)))
    squares = [np.full_like(table, 1e-2) for table in (model.grams, model.affixes, model.words, model.transitions)]

    def improve(k: int, table: np.ndarray, gradient: np.ndarray) -> None:
        squares[k] += gradient**2
        table += rate * gradient / np.sqrt(squares[k])

    def sums(rows: np.ndarray, errors: np.ndarray, length: int) -> np.ndarray:
        return np.stack([np.bincount(rows, errors[:, label], length) for label in range(labels)], axis=1)

    truth = np.array([names.index(language) for language in languages])
    for _ in range(passes):
        pieces: list[tuple[int, str]] = []
        for k, text in enumerate(texts):
            words, at = text.split(" "), 0
            while at < len(words):
                length = int(random.integers(5, 100))
                pieces.append((truth[k], " ".join(words[at : at + length])))
                at += length
        order = random.permutation(len(pieces))
        for part in np.array_split(order, max(len(order) // 400, 1)):
            column = pa.array([pieces[k][1] for k in part], pa.large_string())
            features = _features(*text_buffers(column), lexicon)
            if not len(features.starts):
                continue
            label = np.repeat([pieces[k][0] for k in part], np.diff(features.first))
            fresh = np.zeros(len(label), bool)
            fresh[np.minimum(features.first[:-1:20], len(label) - 1)] = True
            fresh[0] = True
            chance, moved = forward_backward(_emissions(model, features), model.transitions, fresh)
            errors = np.eye(labels)[label] - chance
            inner = np.flatnonzero(~fresh[1:])
            seen = np.bincount(label[inner] * labels + label[inner + 1], minlength=labels**2).reshape(labels, labels)
            counts = np.diff(np.r_[features.starts, len(features.grams)])
            owners = np.repeat(np.arange(len(label)), counts)
            inside = np.arange(features.starts[0], len(features.grams))
            in_word = inside < features.ends[owners]
            improve(0, model.grams, sums(features.grams[inside[in_word]], errors[owners[in_word]], size))
            improve(1, model.affixes, sum(sums(features.affixes[:, k], errors, size) for k in range(features.affixes.shape[1])))
            improve(2, model.words, sums(features.entries, errors, len(lexicon) + 1))
            improve(3, model.transitions, seen - moved)
    return model


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _predict(tagger: Tagger, text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a column: language and score of each text, language of each word, first word of each text."""
    names = np.array(tagger.languages)
    data, offsets = text_buffers(text)
    for low, high in text_slices(text, SLICE_BYTES):
        features = _features(data, offsets[low : high + 1], tagger.lexicon)
        shares, tags = np.zeros((high - low, len(names))), np.zeros(0, np.int64)
        if len(features.starts):
            fresh = np.zeros(len(features.starts) + 1, bool)
            fresh[features.first[:-1]] = True
            chance, _ = forward_backward(_emissions(tagger, features), tagger.transitions, fresh[:-1])
            tags = chance.argmax(axis=1)
            sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(chance * features.letters[:, None], axis=0)])
            shares = sums[features.first[1:]] - sums[features.first[:-1]]
        total = shares.sum(axis=1)
        known = np.array([_has_letter(value.as_py()) for value in text.slice(low, high - low)]) & (total > 0)
        score = np.where(known, shares.max(axis=1) / np.where(total > 0, total, 1), 0.0)
        yield np.where(known, names[shares.argmax(axis=1)], UNKNOWN), np.clip(score, 0, 1), names[tags], features.first


def _label(model, with_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for languages, scores, words, first in _predict(model.value, batch.column("text")):
                columns = {"doc_id": batch.column("doc_id").slice(low, len(scores)), "lang_pred": pa.array(languages.tolist(), pa.string()), "score": pa.array(scores)}
                if with_words:
                    columns["word_langs"] = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(words.tolist(), pa.string()))
                yield pa.record_batch(columns)
                low += len(scores)

    return run


def _keep(model, least_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [(languages != UNKNOWN) & (scores >= least_share) for languages, scores, *_ in _predict(model.value, batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate(known))) if known else batch

    return run


def _spread_stretches(text: Column, seed: Column) -> Column:
    """A whole text, or stretches from all its parts if it is long; ``seed`` decides where in its part each begins."""
    part = F.floor(F.length(text) / SAMPLE_STRETCHES)
    shift = F.pmod(seed, F.greatest(part - STRETCH_CHARACTERS + 1, F.lit(1)))
    stretches = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_STRETCHES - 1)), lambda k: F.substring(text, (k * part + shift + 1).cast("int"), F.lit(STRETCH_CHARACTERS)))
    return F.when(F.length(text) <= SAMPLE_STRETCHES * STRETCH_CHARACTERS, text).otherwise(F.array_join(stretches, " "))


def sample_labelled(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> pd.DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of their id: ``text``, ``lang``.
    Long texts are learned from stretches spread over all of them."""
    labelled = documents.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], "lang": []})
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(chance < F.element_at(share, F.col("lang")))
    return chosen.orderBy("doc_id").select(_spread_stretches(F.col("text"), F.xxhash64("doc_id")).alias("text"), "lang").toPandas()


def _learn(documents: DataFrame, learn_from: Column | None):
    """A broadcast tagger, or None where no document has a language."""
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    sample = sample_labelled(documents if learn_from is None else documents.where(learn_from))
    if sample.empty:
        return None
    return documents.sparkSession.sparkContext.broadcast(learn_tagger(sample["text"].tolist(), sample["lang"].tolist()))


def identify_languages(documents: DataFrame, learn_from: Column | None = None, with_words: bool = False) -> DataFrame:
    """The language of each whole text: ``doc_id``, ``lang_pred`` and ``score``.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; further columns are ignored. The tagger
    learns from a sample of the documents that have a ``lang`` and meet ``learn_from``, a condition
    on these columns; a prediction uses the text alone. ``score`` is the share of the text's words,
    by probability, that are in the predicted language. ``with_words`` adds ``word_langs``, the
    language of each word.

    Null texts and those without a letter get ``und`` and a score of 0, as does every text when
    no document to learn from has a language. Repeated rows are labelled each.
    """
    model = _learn(documents, learn_from)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        result = texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        return result.withColumn("word_langs", F.array().cast("array<string>")) if with_words else result
    return texts.mapInArrow(_label(model, with_words), "doc_id long, lang_pred string, score double" + ", word_langs array<string>" * with_words)


def keep_identified(documents: DataFrame, learn_from: Column | None = None, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents, with all their columns, whose text is in some language.

    Null texts and those without a letter go, and so do texts of which no language has
    ``least_share`` of the words: jumbled words, or lists in many languages. Where no document has
    a language to learn from, all with a letter stay. Repeated rows are judged alike.
    """
    model = _learn(documents, learn_from)
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    return documents.mapInArrow(_keep(model, least_share), documents.schema)
