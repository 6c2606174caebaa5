"""Posting days, dictionary gaps, skill sets and the table of current postings."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from hirelens.functions.dates import posted_on
from hirelens.operators.cleaning import dictionary_gaps
from hirelens.operators.skill_sets import frequent_skill_sets, skill_baskets
from hirelens.plans.cleaning import Dictionaries
from hirelens.plans import refresh
from hirelens.plans.refresh import refresh_postings_job
from hirelens.sources.postings import RAW_COLUMNS


def test_posting_days(spark):
    cases = [
        ("Posted 3 days ago", "2024-03-01", dt.date(2024, 2, 27)),
        (" POSTED 1 day ago\t", "2024-03-01", dt.date(2024, 2, 29)),
        ("Just now", "2024-03-01", dt.date(2024, 3, 1)),
        ("posted today", "2024-02-30", None),
        ("posted today", "2024-03-01\n", None),
        ("posted today", "0001-01-01", dt.date(1, 1, 1)),
        ("posted 999 days ago", "0001-01-01", None),
        ("posted 1000 days ago", "2024-03-01", None),
        ("posted 30+ days ago", "2024-03-01", None),
        ("posted few days ago", "2024-03-01", None),
        (None, "2024-03-01", None),
        ("posted today", None, None),
    ]
    rows = spark.createDataFrame(cases, "age string, scraped string, expected date")
    wrong = rows.where(~posted_on(F.col("age"), F.col("scraped")).eqNullSafe(F.col("expected")))
    assert wrong.collect() == []


def test_gaps_are_counted_once_per_posting(spark):
    postings = spark.createDataFrame(
        [("NYC", "SQL, Flux, flux "), ("Gotham", "['flux', ' ']"), (None, None), ("gotham", "sql")], "location string, required_skills string"
    )
    gaps = dictionary_gaps(
        postings,
        spark.createDataFrame([("sql", "SQL")], "alias string, skill string"),
        spark.createDataFrame([("nyc", "New York")], "alias string, city string"),
        spark.createDataFrame([("New York", "United States")], "city string, country string"),
    )
    assert sorted(map(tuple, gaps.collect())) == [("city", "Gotham", 2, 50.0), ("skill", "flux", 2, 50.0)]


def test_skill_sets_equal_counting_all_subsets(spark):
    rows = [("A", [s for k, s in enumerate("abcdef") if i % (k + 2) == 0] + ["a"]) for i in range(200)]
    rows += [("B", ["x", "y", "x"])] * 9 + [("B", ["x", "z"])] * 10 + [("B", None), ("C", ["p", "q"])]
    postings = spark.createDataFrame(rows, "job_title_short string, job_skills array<string>")
    totals = Counter(role for role, _ in rows)
    counts = Counter(
        (role, chosen) for role, skills in rows for n in range(2, 8) for chosen in combinations(sorted(set(skills or ())), n)
    )
    expected = {key: n for key, n in counts.items() if n >= 10 and n * 100 >= 7 * totals[key[0]]}
    found = frequent_skill_sets(skill_baskets(postings, min_pct=7)).collect()
    assert {(r.role, tuple(r.skills)): r.postings for r in found} == expected and len(found) == len(expected)
    assert all(abs(r.pct - r.postings * 100 / totals[r.role]) < 1e-9 for r in found)
    assert frequent_skill_sets(skill_baskets(postings.limit(0))).collect() == []


def _scrape(spark, *rows):
    schema = ", ".join(f"{name} string" for name in RAW_COLUMNS)
    full = [{"job_title": title, "posting_date": age, "scraped_date": day, "source_url": url} for title, age, day, url in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in RAW_COLUMNS) for row in full], schema)


def test_scrapes_merge_in_any_order(spark, tiny, monkeypatch):
    monkeypatch.setattr(refresh, "MOST_PARTS", 2)
    d = Dictionaries.load(spark, tiny)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _scrape(spark, ("Analyst", "Posted 2 days ago", "2024-01-03", "u1"), ("Clerk", None, None, "u2"), ("Lost", None, "2024-01-03", " "))
    second = _scrape(spark, ("Senior Analyst", "Posted today", "2024-01-10", "u1"), ("Data Analyst", None, "2024-01-10", "u1"), ("Lost", None, "2024-01-03", " "))

    def merged(name, *scrapes):
        previous = None
        for k, scrape in enumerate(scrapes):
            path = f"{folder}/{name}{k}"
            rows = refresh_postings_job(scrape, d, path, previous)
            previous = path
        assert refresh.postings_without_url(spark, previous).count() == 1
        return sorted(map(tuple, rows.select("source_url", "job_title", "first_scraped", "last_scraped", "posted_on").collect()))

    expected = [("u1", "Data Analyst", "2024-01-03", "2024-01-10", dt.date(2024, 1, 1)), ("u2", "Clerk", None, None, None)]
    assert merged("a", first, second) == merged("b", second, first, second) == merged("c", first.unionByName(second)) == expected
    assert merged("d", first, second, first, second) == expected
    assert spark.read.parquet(f"{folder}/d1/parts").count() == 2 and spark.read.parquet(f"{folder}/d2/parts").count() == 1
