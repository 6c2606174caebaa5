"""Removal of repeated passages from odd tables, against a plain version, on made-up words."""

from __future__ import annotations

import random

import pytest

from hirelens.llm.passage_dedup import cut_repeated_passages, find_repeated_passages

_LONG = " ".join(f"w{k}" for k in range(30))
_TABLES = {
    "short texts only": ["one two", "three"],
    "one null": [None],
    "one endless word": [_LONG, "x" * 3_000_000, _LONG],
    "one word again and again": ["w " * 70, "w " * 19, "w " * 20],
    "passages in other places": [_LONG, "a b c " + _LONG + " d", "w3 w4", _LONG.replace("w15", "y") + " " + _LONG],
}


def _removed(texts, width):
    seen, removed = set(), []
    for text in texts:
        words = (text or "").split()
        cut = set()
        for at in range(len(words) - width + 1):
            window = tuple(words[at : at + width])
            cut |= set(range(at, at + width)) if window in seen else set()
            seen.add(window)
        removed.append(len(cut))
    return removed


@pytest.mark.parametrize("width", [20, 7, 1])
@pytest.mark.parametrize("name", _TABLES)
def test_odd_tables(spark, name, width):
    texts = _TABLES[name]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_repeated_passages(table, width).orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == _removed(texts, width)
    assert cut_repeated_passages(table, width).count() == len(texts)


def test_a_repeated_row_keeps_its_text(spark):
    table = spark.createDataFrame([(1, _LONG), (1, _LONG), (2, _LONG)], "doc_id long, text string").repartition(3)
    assert sorted((row.doc_id, row.n_removed) for row in find_repeated_passages(table).collect()) == [(1, 0), (1, 0), (2, 30)]


def test_many_random_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(200)]
    rows = find_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), 9).orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == _removed(texts, 9)
