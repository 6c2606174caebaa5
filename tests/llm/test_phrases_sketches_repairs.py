"""Phrase mining, text sketches and conversation repair against plain versions, on small made-up rows."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelens.llm import collocations
from hirelens.llm.collocations import mine_phrases
from hirelens.llm.containment_sketch import as_fingerprint, containment, merge_sketches, sketch_documents
from hirelens.llm.conversation_repair import crossings, find_edits, forward, repair_conversations, turn_matrix


def _plain_phrases(rows, longest, least, top):
    found, totals, result = {}, Counter(), []
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update(tuple(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    for lang, counts in found.items():
        candidates = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        longer = Counter()
        for phrase, a in candidates.items():
            for n in range(2, len(phrase)):
                for k in range(len(phrase) - n + 1):
                    longer[phrase[k : k + n]] = max(longer[phrase[k : k + n]], a)
        scored = []
        for phrase, a in candidates.items():
            if not longer[phrase] or 100 * longer[phrase] < 50 * a:
                score, k = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        result += [(lang, rank, name.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, name, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize(("longest", "top", "bucket_words"), [(3, 2000, 1_000_000), (4, 7, 150), (2, 20, 1000)])
def test_phrases_equal_plain_counts(spark, monkeypatch, longest, top, bucket_words):
    monkeypatch.setattr(collocations, "BUCKET_WORDS", bucket_words)
    rng = random.Random(4)
    passage = "Over the Hills and far away, the river runs on and on"
    rows = [(None, "xx"), ("", None), ("é é é é. é é é é", None), ("a" * 50_000, "xx"), ("\t.,; \n", "yy"), ("one", "yy")]
    rows += [(" ".join(rng.choices(["Up", "up", "to", "the", "a;", "b", "c\nd", "x-y"], k=60)), rng.choice(["xx", "yy", None])) for _ in range(60)]
    rows += [(passage, "xx")] * 15
    table = spark.createDataFrame([(*row, "n", 1) for row in rows], "text string, lang string, phrase string, n int").repartition(5)
    assert sorted(map(tuple, mine_phrases(table, longest=longest, top=top).collect())) == _plain_phrases(rows, longest, 10, top)


def test_sketches_estimate_containment(spark):
    rng = random.Random(6)
    words = [str(rng.random()) for _ in range(4000)]
    texts = {"long": words, "part": words[500:1500], "half": words[:500] + [str(rng.random()) for _ in range(500)], "other": [str(rng.random()) for _ in range(900)],
             "copy": words, "one": ["One"], "same one": ["one"], "none": [], "blank": [" \n "], "null": None}
    rows = [(name, None if text is None else " ".join(text), "kept") for name, text in texts.items()]
    sketches = sketch_documents(spark.createDataFrame(rows, "name string, text string, hash string"))
    assert sketches.columns == ["name", "text", "hash", "sketch"]
    pairs = sketches.alias("a").join(sketches.alias("b"), F.lit(True)).select(F.col("a.name"), F.col("b.name"), containment(F.col("a.sketch"), F.col("b.sketch")))
    share = {(a, b): value for a, b, value in pairs.collect()}
    assert share["long", "copy"] == share["one", "same one"] == share["null", "blank"] == share["none", "null"] == 1
    assert share["long", "part"] == 1 and share["long", "half"] == pytest.approx(0.5, abs=0.15)
    assert share["long", "other"] == share["one", "long"] == share["none", "long"] == 0
    sizes = {row.name: len(row.sketch) for row in sketches.collect()}
    assert sizes["long"] == pytest.approx(3996 / 8, rel=0.2) and sizes["one"] == 1 and sizes["none"] == sizes["null"] == 0
    prints = {row[0]: row[1] for row in sketches.select("name", as_fingerprint(F.col("sketch"))).collect()}
    assert prints["long"] == prints["copy"] and len(prints["long"]) == 16 * sizes["long"] and prints["null"] == ""


def test_sketches_of_groups_are_unions(spark):
    texts = [("a", "one two three four five six"), ("a", "six seven"), ("a", None), ("b", ""), ("b", None), ("c", "w " * 300)]
    sketches = sketch_documents(spark.createDataFrame(texts, "kind string, text string"), one_in=1)
    merged = {row.kind: row.sketch for row in merge_sketches(sketches, "kind", one_in=1).collect()}
    assert len(merged["a"]) == 3 and merged["a"] == sorted({value for row in sketches.collect() if row.kind == "a" for value in row.sketch})
    assert merged["b"] == [] and len(merged["c"]) == 1
    assert merge_sketches(sketches.limit(0), "kind").count() == 0


def _cheapest(codes: list[str]) -> tuple[int, str]:
    """Least cost and edits by trying all ways in order of cost, then of their letters."""
    follows = {("", "s"): "s", **{(state, "u"): "u" for state in ("", "s", "a")}, ("u", "a"): "a"}
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(ways)
        if at == len(codes) and state in ("", "a"):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        other = "a" if state == "u" else "u"
        heapq.heappush(ways, (cost + 3, edits + "I", at, other))
        if at < len(codes):
            initial, fault = codes[at]
            heapq.heappush(ways, (cost + 4, edits + "D", at + 1, state))
            if fault != "x":
                more = 3 * (fault == "t")
                heapq.heappush(ways, (cost + 3 + more, edits + "R", at + 1, other))
                if (state, initial) in follows:
                    heapq.heappush(ways, (cost + more, edits + "K", at + 1, follows[state, initial]))


def _cost(codes: list[str], edits: str) -> int:
    """What edits cost, given the turns they apply to."""
    faults = iter(code[1] for code in codes)
    price = {"K": 0, "R": 3, "D": 4, "I": 3}
    return sum(price[edit] + (edit != "I" and next(faults) == "t" and edit != "D") * 3 for edit in edits)


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(8)
    for _ in range(1500):
        codes = [rng.choice("uuaas?") + rng.choice("---tx") for _ in range(rng.randint(0, 12))]
        edits = "".join(letters for letters, _ in find_edits("".join(codes)))
        assert (_cost(codes, edits), edits) == _cheapest(codes)


def test_blocks_of_turns_meet_in_the_same_states():
    rng = random.Random(9)
    codes = [rng.choice("uas?") + rng.choice("--tx") for _ in range(200)]
    matrices = [turn_matrix(code) for code in codes]
    end = min((way[0], state) for state, way in enumerate(forward(matrices, 0)) if way)[1]
    blocks = [[forward(matrices[k : k + 30], state) for state in range(4)] for k in range(0, 200, 30)]
    assert crossings(blocks, 0, end) == [*crossings(matrices, 0, end)[29::30], end]


# Turns made up for these tests, with the faults that a damaged export shows.
_TURNS = [
    ("a", 1, "system", "Be brief."), ("a", 2, "user", "Why?"), ("a", 3, "assistant", "Because."), ("a", 3, "assistant", "Because."),
    ("b", None, "user", "No number."), ("b", 5, "tool", "cut o"), ("b", 9, None, " "), ("c", 1, "user", None), (None, 1, "assistant", "Who asked?"),
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(*turn, "x") for turn in _TURNS], "conv_id string, turn long, role string, text string, place string")
    rows = repair_conversations(turns).orderBy("conv_id", "place", "edit_no").collect()
    repaired = {conv: [(row.edit, row.fault, row.role, row.text) for row in rows if row.conv_id == conv] for conv in ("a", "b", "c", None)}
    assert repaired["a"] == [("K", None, "system", "Be brief."), ("K", None, "user", "Why?"), ("K", None, "assistant", "Because."), ("D", "duplicate", "assistant", "Because.")]
    assert repaired["b"] == [("K", None, "user", "No number."), ("R", "truncated", "assistant", "cut o"), ("D", "blank", "", " ")]
    assert repaired["c"] == [("D", "blank", "user", "")]
    assert [row[0] for row in repaired[None]] == ["I", "K"]
    assert repair_conversations(turns.limit(0)).count() == 0


def test_one_long_conversation_spreads_over_blocks(spark):
    rng = random.Random(10)
    turns = [(1, k, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "no", "", f"{k}!", f"{k}"])) for k in range(3000)]
    rows = repair_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").repartition(6)).orderBy("place", "edit_no").collect()
    seen, codes = set(), []
    for _, _, role, text in turns:
        fault = "x" if not text or (role, text) in seen else "-" if text[-1] in ".!?" else "t"
        seen.add((role, text))
        codes.append((role[0] if role != "tool" else "?") + fault)
    assert (sum(row.cost for row in rows), "".join(row.edit for row in rows)) == _cheapest(codes)
    orderly = {"su", "ua", "au"}
    assert sum(row.misplaced for row in rows) == sum(a[0] + b[0] not in orderly for a, b in zip(codes, codes[1:], strict=False))
