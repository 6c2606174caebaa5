"""Every stage of the corpus pipeline on tiny, empty and odd tables of made-up rows."""

from __future__ import annotations

import pytest

import corpus_pipeline

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_PROSE = " ".join(f"word{k}" for k in range(60))
_TABLES = {
    "empty": [],
    "one null": [None],
    "no letters": ["12 34", " \n ", "", None],
    "a few short texts": [None, "", "one two", "three four"],
    "copies and a shared passage": [_PROSE, _PROSE, _PROSE + " " + " ".join(f"more{k}" for k in range(60)), None, "x" * 50_000],
}
_KEPT = {"empty": set(), "one null": set(), "no letters": set(), "a few short texts": {2, 3}, "copies and a shared passage": {0, 2, 4}}


@pytest.mark.parametrize("name", _TABLES)
def test_stages_keep_what_they_promise(spark, name):
    rows = [(k, text, "en" if k % 2 else None, f"s{k % 2}" if k else None, len(text or "")) for k, text in enumerate(_TABLES[name])]
    docs = spark.createDataFrame(rows, _SCHEMA)
    for stage, apply in corpus_pipeline.STAGES[:3]:
        docs = apply(spark, docs, "")
        assert docs.columns == [field.split()[0] for field in _SCHEMA.split(", ")], stage
    kept = {row.doc_id: row for row in docs.collect()}
    assert set(kept) == _KEPT[name] and all(row.n_chars == len(row.text) for row in kept.values())
    mixed = corpus_pipeline.STAGES[3][1](spark, docs, "")
    assert {row.doc_id for row in mixed.collect()} <= set(kept)
    pieces = corpus_pipeline.STAGES[4][1](spark, mixed, "").collect()
    assert len(pieces) >= mixed.count() and all(row.length <= 1024 for row in pieces)
