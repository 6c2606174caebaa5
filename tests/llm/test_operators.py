"""The corpus operators against plain versions of what they promise, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm.hilbert_shards import hilbert_order, shard_documents
from hirelens.llm.language_id import forward_backward, identify_languages, keep_identified
from hirelens.llm.mixing import mix_sources, route_words, share_targets
from hirelens.llm.ngram_join import join_similar_documents
from hirelens.llm.packing import pack_documents, plan_sequences
from hirelens.llm.passage_dedup import cut_repeated_passages, find_repeated_passages
from hirelens.llm.quality_model import score_quality
from hirelens.llm.token_counts import count_tokens
from hirelens.llm.vector_dedup import link_near_vectors
from hirelens.llm.vector_search import search_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, size string, score string, row string"


def _texts() -> list[str | None]:
    """Random words with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(5)
    def word():
        return "".join(rng.choices("abcdefg", k=rng.randint(1, 5)))

    passage = [word() for _ in range(45)]
    texts: list[str | None] = [None, "", " \n ", "one", "One", "two words", "☃ <|endoftext|> x y", "1 2 3", "B A " * 30]
    for k in range(40):
        words = [word() for _ in range(rng.randint(30, 200))]
        texts.append(" ".join(words + passage * (k % 3 == 0)))
        for _ in range(k % 4):
            changed = list(words)
            changed[rng.randrange(len(words))] = word()
            texts.append("\n".join(changed))
    texts += [texts[9]] * 30 + [" ".join(word() for _ in range(9000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, text, "en" if k % 5 else None, f"s{k % 4}" if k % 7 else None, len(text or ""), "b", "s", "s", "r") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.mark.parametrize("group_shingles", [2_000_000, 500])
def test_similar_documents_are_linked(documents, texts, group_shingles):
    sets = []
    for text in texts:
        words = [word.lower() for word in _words(text)]
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} - {()})
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar_documents(documents, group_shingles=group_shingles).collect()}
    assert got == {k: (len(sets[k]), component[k]) for k in range(len(sets))}


def test_repeated_passages_are_cut(documents, texts):
    seen, expected, kept_texts = set(), {}, {}
    for k, text in enumerate(texts):
        words = _words(text)
        covered = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                covered[at : at + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(word for word, cut in zip(words, covered, strict=True) if not cut)
        expected[k] = (len(words), sum(covered), hashlib.sha256(kept).hexdigest())
        kept_texts[k] = kept.decode() if any(covered) else text
    got = find_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected
    assert all(sum(b - a for a, b in r.removed) == r.n_removed for r in got)
    cut = cut_repeated_passages(documents)
    assert cut.columns == documents.columns
    assert {r.doc_id: r.text for r in cut.collect()} == kept_texts


def test_packing_holds_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(documents, path, length=256).toPandas()
    by_document = dict(list(pieces.sort_values("piece").groupby("doc_id")))
    for k, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        rows = by_document[k]
        assert rows["length"].sum() * 4 == len(ids) and (rows["length"].iloc[1:] == 256).all()
        assert [zlib.crc32(ids[4 * a : 4 * (a + n)]) for a, n in zip(rows["start"], rows["length"], strict=True)] == rows["ids_crc32"].tolist()
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all() and rows["length"].sum() <= 256


@pytest.mark.parametrize(("shape", "waste"), [("skewed", 0.005), ("even", 0.04)])
def test_sequences_are_nearly_full(shape, waste):
    rng = np.random.default_rng(1)
    # Evenly spread lengths leave half the pieces longer than half a sequence, which no packing joins.
    lengths = rng.integers(1, 256, 20_000) if shape == "even" else rng.lognormal(4, 1, 50_000).astype(int) % 255 + 1
    counts = np.bincount(lengths, minlength=257)
    plan = plan_sequences(counts)
    used = Counter()
    for times, lengths in plan:
        assert sum(k * n for k, n in lengths.items()) <= 256
        used.update({k: n * times for k, n in lengths.items()})
    assert [used[k] for k in range(257)] == counts.tolist()
    assert sum(times for times, _ in plan) <= (1 + waste) * (counts * np.arange(257)).sum() / 256


def test_no_more_sequences_than_longest_first():
    rng = np.random.default_rng(5)
    for pieces in (30, 900, 40_000):
        for lengths in (rng.integers(1, 128, pieces), rng.integers(35, 50, pieces), rng.lognormal(3, 1, pieces).astype(int) % 127 + 1):
            counts = np.bincount(lengths, minlength=129)
            free: list[int] = [0] * 129  # open sequences by the room they have left
            needed = 0
            for length in sorted(lengths.tolist(), reverse=True):
                room = next((room for room in range(length, 129) if free[room]), None)
                if room is None:
                    needed, room = needed + 1, 128
                else:
                    free[room] -= 1
                free[room - length] += 1
            assert sum(times for times, _ in plan_sequences(counts)) <= needed


def test_partners_are_kept_for_long_pieces():
    counts = np.zeros(1025, np.int64)
    counts[[256, 768]] = 8000
    assert plan_sequences(counts) == [(8000, Counter({768: 1, 256: 1}))]


def test_token_counts_equal_the_library(documents, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, path).collect()}
    assert got == {k: (len((text or "").encode()), len(library.encode(text or ""))) for k, text in enumerate(texts)}


def test_mix_comes_near_its_targets(documents, texts):
    # The last text is longer than what is wanted from its source, so it could only be left out.
    mix = mix_sources(documents.withColumn("sources", F.array("source")).where(F.col("doc_id") < len(texts) - 1)).collect()
    assert {r.doc_id: r["size"] for r in mix} == {k: len(_words(text)) for k, text in enumerate(texts[:-1])}
    for source in {r.sources[0] for r in mix}:
        own = [r for r in mix if r.sources[0] == source]
        assert abs(sum(r.repeats * r["size"] for r in own) - own[0].targets[0]) <= 0.05 * own[0].targets[0]
    assert all(0 <= r.repeats <= 3 for r in mix)
    assert share_targets({"a": 100, "b": 1, None: 10}) == pytest.approx({"a": 5 * 108 / 6, "b": 3, None: 18})


def test_short_texts_make_up_for_a_long_one(spark):
    # "a" should supply 20,000 words: its long text alone, or all of its short ones.
    rows = [(0, "w " * 20_000, ["a"]), *((k, "w " * 20, ["a"]) for k in range(1, 1001)), (1001, "w " * 10_000, ["b"])]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, sources array<string>"), weights=(2, 3)).collect()
    own = [r for r in mix if r.sources == ["a"]]
    assert own[0].targets == [20_000] and sum(r.repeats * r["size"] for r in own) == 20_000


def test_words_flow_to_overlapping_sources():
    # "b" alone is too small for its quota; documents that are in both sources make up for it.
    taken = route_words({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 90})
    assert sum(taken.values()) == 190 and taken[("b",)] <= 10 and taken[("a", "b")] >= 80


def test_shards_follow_the_curve(documents, texts):
    rows = shard_documents(documents, 7).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == len(texts) and sizes.max() - sizes.min() <= 1
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in rows.groupby("shard"))
    assert rows.sort_values(["shard", "slot"])["curve"].is_monotonic_increasing
    cells = sorted(range(512), key=hilbert_order(3, 3).__getitem__)
    points = [np.array([cell >> 3 * d & 7 for d in range(3)]) for cell in cells]
    assert all(abs(a - b).sum() == 1 for a, b in itertools.pairwise(points))


def test_sources_with_a_long_common_prefix_get_shards_of_their_own(spark):
    rows = [(k, "word " * (k % 7), "en", f"https://example.test/crawl/{'ab'[k % 2]}") for k in range(400)]
    shards = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 2).collect()
    assert len({(row.doc_id % 2, row.shard) for row in shards}) == 2


def test_languages_and_quality(spark):
    # Made-up words of two languages, and shouted text as bad quality.
    rng = random.Random(2)
    kinds = {"xx": ["thana", "ering", "ouly", "the"], "yy": ["zuber", "ünge", "schei", "und"]}
    rows = []
    for k in range(300):
        lang = "xx" if k % 2 else "yy"
        text = " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(40))
        rows.append((k, text.upper() + "!!" if k % 3 == 0 else text, lang))
    rows += [(900, None, None), (901, "12 34", None), (902, "", "xx")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(documents, F.col("doc_id") < 200, with_words=True).collect()}
    assert all(got[k].lang_pred == lang and len(got[k].word_langs) == 40 for k, _, lang in rows[:300])
    assert all((got[k].lang_pred, got[k].score) == ("und", 0.0) for k in (900, 901, 902))
    assert keep_identified(documents).count() == 300
    labels = documents.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")).where("doc_id < 300")
    scores = {r.doc_id: r for r in score_quality(documents, labels, F.col("doc_id") < 200).collect()}
    assert len(scores) == 303 and all(scores[k].predicted == (k % 3 != 0) for k in range(200, 300))


def test_marginals_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    fresh = np.array([1, 0, 0, 1, 0, 0], bool)
    chance, counts = np.zeros((6, 3)), np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=6):
        inner = [k for k in range(1, 6) if not fresh[k]]
        weight = np.exp(sum(scores[k, y] for k, y in enumerate(path)) + sum(moves[path[k - 1], path[k]] for k in inner))
        chance[range(6), path] += weight
        for k in inner:
            counts[path[k - 1], path[k]] += weight
    total = chance[0].sum()
    got = forward_backward(scores, moves, fresh)
    assert np.allclose(got[0], chance / total) and np.allclose(got[1], counts / total)


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    vectors = [*base, *(base[:40] + rng.normal(size=(40, 16)) * 0.05), *[base[0]] * 5, np.zeros(16)]
    rows = [(k, [float(x) for x in vector], k % 20 % 3) for k, vector in enumerate(vectors)]
    rows += [(500, None, 1), (501, [1.0, None], 1), (502, [float("nan")] * 16, 1), (503, rows[0][1], None), (504, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {r.vec_id: r for r in link_near_vectors(table).collect()}
    unit = np.stack(vectors[:-1]) / np.linalg.norm(vectors[:-1], axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows[: len(unit)]])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [links[k].n_links for k in range(len(unit))] == (near.sum(axis=1) - 1).tolist()
    assert all(links[k].n_links == 0 and links[k].kept for k in (len(unit), 500, 501, 502, 503, 504))

    levels = {k: np.floor(256 * np.array(vector)) for k, vector, _ in rows if vector and len(vector) == 16 and np.isfinite(vector).all()}
    expected = set()
    for query in (k for k in levels if k % 10 == 0):
        best = sorted((-int(levels[query] @ levels[k]), k) for k in levels if k != query)[:5]
        expected |= {(query, rank + 1, k, -score) for rank, (score, k) in enumerate(best)}
    assert set(map(tuple, search_vectors(table, F.col("vec_id") % 10 == 0).collect())) == expected


def test_empty_tables_give_no_rows(spark, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        join_similar_documents(nothing), find_repeated_passages(nothing), shard_documents(nothing), identify_languages(nothing), score_quality(nothing, labels),
        pack_documents(nothing, f"{folder}/byte_bpe_50k.json"), count_tokens(nothing, f"{folder}/piece_bpe_32k.model"),
        mix_sources(nothing.withColumn("sources", F.array("source"))), link_near_vectors(vectors), search_vectors(vectors, F.lit(True)),
    ]
    assert [result.count() for result in results] == [0] * len(results)
