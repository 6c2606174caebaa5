"""What the language tagger learns from long labelled texts."""

from __future__ import annotations

from random import Random

from hirelens.llm.language_id import SAMPLE_STRETCHES, STRETCH_CHARACTERS, keep_identified, sample_labelled


def test_all_parts_of_long_texts_are_learned(spark):
    parts = [f"part{k} " * 1000 for k in range(SAMPLE_STRETCHES)]
    texts = [(1, "".join(parts), "a"), (2, "short text", "b"), (3, "x" * 10_000, "b"), (4, "y" * 10_001, "b"), (5, "", "b"), (6, None, "b")]
    learned = sample_labelled(spark.createDataFrame(texts, "doc_id bigint, text string, lang string"))["text"].tolist()
    assert all(f" part{k} " in learned[0] for k in range(SAMPLE_STRETCHES))
    assert len(learned[0]) < SAMPLE_STRETCHES * (STRETCH_CHARACTERS + 1)
    assert (learned[1], learned[2], learned[4], len(learned)) == ("short text", "x" * 10_000, "", 5)
    assert set(learned[3]) == {"y", " "}


def test_texts_without_a_main_language_go(spark):
    # Four made-up languages, each with letters of its own.
    random = Random(3)
    letters = ["abcd", "efgh", "ijkl", "mnop"]

    def words(k: int, n: int) -> list[str]:
        return ["".join(random.choices(letters[k], k=4)) for _ in range(n)]

    rows = [(k, " ".join(words(k % 4, 60)), "wxyz"[k % 4]) for k in range(120)]
    jumbled = " ".join(word for k in range(4) for word in words(k, 25))
    quoting = " ".join(words(0, 60) + words(1, 40))
    rows += [(200, jumbled, None), (201, quoting, None), (202, words(2, 1)[0], None), (203, "12 !", None), (204, None, "w")]
    kept = keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {row.doc_id for row in kept.collect()} == {*range(120), 201, 202}
