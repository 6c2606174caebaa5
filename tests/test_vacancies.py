"""Vacancies against a plain comparison of all pairs of small made-up postings."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import pytest

from hirelens.operators.vacancies import connected, distinct_vacancies

SCHEMA = "job_title string, company_name string, location string, job_description string, scraped_date string, source_url string, source_portal string, id bigint"


def _runs(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def _together(a, b):
    if a[5].strip() and a[5] == b[5]:
        return True
    x, y = _runs(a[3]), _runs(b[3])
    return [v.lower() for v in a[:3]] == [v.lower() for v in b[:3]] and bool(x and y) and 100 * len(x & y) >= 80 * len(x | y)


def _plain(rows):
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if group[i] != group[j] and _together(a, b):
                group = [group[j] if g == group[i] else g for g in group]
    members = defaultdict(list)
    for g, row in zip(group, rows):
        members[g].append(row[:7])
    result = []
    for found in members.values():
        dates = [row[4] for row in found if row[4]]
        last = max(dates, default=None)
        chosen = min((row for row in found if row[4] == last), key=lambda row: [(v or "").encode() for v in row])
        shown = (*chosen[:3], chosen[3][:300], *chosen[4:])
        result.append((*shown, len(found), tuple(sorted({row[6] for row in found})), min(dates, default=None), last))
    return sorted(result, key=repr)


def _made_up(seed):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(60)]
    bases = [" ".join(rng.choices(words, k=rng.choice([0, 2, 4, 5, 30, 90]))) for _ in range(12)]
    rows = []
    for k in range(160):
        text = rng.choice(bases).split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            if text:
                text[rng.randrange(len(text))] = rng.choice(words)
        text = " ".join(text)
        url = rng.choice(["", " ", f"u{rng.randrange(60)}", f"v{k}"])
        rows.append((rng.choice(["Analyst", "ANALYST", "Clerk"]), "Acme", "Oslo", rng.choice([text, text.upper()]), rng.choice([None, "2024-01-02", "2024-02-03"]), url, rng.choice("xyz"), k))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_vacancies_equal_all_pairs(spark, seed):
    rows = _made_up(seed)
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in distinct_vacancies(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=repr) == _plain(rows)
    assert sum(row[7] for row in got) == len(rows)


def test_time_follows_the_length_of_descriptions(spark):
    """Made-up descriptions of 40,000 words; splitting them again for every run would take minutes."""
    text = " ".join(f"w{k}" for k in range(40_000))
    rows = [("Clerk", "Acme", "Oslo", f"{text} {end}", "2024-01-02", f"u{end}", "x", end) for end in range(2)]
    started = time.monotonic()
    assert [row.postings for row in distinct_vacancies(spark.createDataFrame(rows, SCHEMA)).collect()] == [2]
    assert time.monotonic() - started < 60


def test_no_postings(spark):
    assert distinct_vacancies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_chain_is_one_group(spark):
    order = random.Random(3).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (5, 5)], "a bigint, b bigint")
    assert {tuple(row) for row in connected(links).collect()} == {(k, 0) for k in range(1, 300)} | {(901, 900)}
