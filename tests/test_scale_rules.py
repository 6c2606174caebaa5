"""Numbering, alias lookups, medians and box figures that hold for tables of any size."""

from __future__ import annotations

import random
import time
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.functions.lookups import longest_prefix
from hirelens.operators.cleaned_reports import skill_demand
from hirelens.operators.ranking import number_rows
from hirelens.operators.salaries import salary_box_by_role


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_numbers_equal_a_plain_sort(spark, coalesce):
    rng = random.Random(1)
    rows = [(rng.randint(0, 20), f"s{k}", [k]) for k in range(3000)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        ranked = number_rows(spark.createDataFrame(rows, "n int, name string, extra array<int>").repartition(7), [F.desc("n"), F.asc("name")])
        assert ranked.columns == ["n", "name", "extra", "rank"]
        got = ranked.orderBy("rank").select("rank", "n", "name").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    expected = sorted(((n, name) for n, name, _ in rows), key=lambda row: (-row[0], row[1]))
    assert [tuple(row) for row in got] == [(rank, *row) for rank, row in enumerate(expected, 1)]
    assert number_rows(ranked.limit(0).drop("rank"), [F.asc("n")]).count() == 0


@pytest.mark.parametrize("whole_words", [False, True])
def test_the_longest_prefix_wins(spark, whole_words):
    aliases = {"la": "Los Angeles", "las v": "Vegas", "são": "Sao Paulo", "nyc": "New York", "n": "N"}
    texts = ["la", "las vegas", "lagos", "são paulo", "nyc, ny", "new", "x", "", None]

    def expected(text):
        for alias in sorted(aliases, key=len, reverse=True):
            if text is not None and text.startswith(alias) and not (whole_words and text[len(alias) :][:1].isalpha()):
                return aliases[alias]
        return None

    table = spark.createDataFrame([(text,) for text in texts], "text string")
    got = table.select("text", longest_prefix(F.col("text"), list(aliases.items()), whole_words)).collect()
    assert [tuple(row) for row in got] == [(text, expected(text)) for text in texts]
    assert table.select(longest_prefix(F.col("text"), [], whole_words)).distinct().collect() == [(None,)]


def test_many_aliases_cost_little_more_than_few(spark):
    texts = spark.range(20_000).select(F.concat(F.lit("city "), F.col("id") % 7000).alias("text"))

    def seconds(count):
        pairs = [(f"city {k}", str(k)) for k in range(count)]
        best = []
        for _ in range(3):
            begin = time.perf_counter()
            texts.select(longest_prefix(F.col("text"), pairs).alias("city")).agg(F.count("city")).collect()
            best.append(time.perf_counter() - begin)
        return min(best)

    assert seconds(5000) < 5 * seconds(50) + 1


def test_box_figures_by_hand(spark):
    pay = {"A": [10.0, 20.0, 30.0, 40.0, 1000.0], "B": [5.0, 5.0, 7.0, 9.0], "C": [1.0]}
    rows = [(role, value) for role, values in pay.items() for value in values] + [("A", None), (None, 3.0)]
    got = salary_box_by_role(spark.createDataFrame(rows, "job_title_short string, salary_year_avg double"), roles=2).collect()
    boxes = {row.role: row for row in got}
    for role in "AB":
        assert [boxes[role].q1, boxes[role].median, boxes[role].q3] == np.percentile(pay[role], [25, 50, 75]).tolist()
    assert (boxes["A"].n, boxes["A"].whisker_lo, boxes["A"].whisker_hi, boxes["A"].outliers, boxes["A"].plot_order) == (5, 10, 40, 1, 1)
    assert (boxes["B"].whisker_lo, boxes["B"].whisker_hi, boxes["B"].outliers, boxes["B"].plot_order) == (5, 9, 0, 2)


def test_skill_demand_by_hand(spark):
    # Four made-up postings, one of which lists a skill twice and one none.
    cleaned = spark.createDataFrame([("sql, SQL", 10.0), ("sql, r", 40.0), ("r", None), ("", 5.0)], "required_skills string, salary_usd double")
    dictionary = spark.createDataFrame([("sql", "SQL", "Databases")], "alias string, skill string, category string")
    got = {row.skill: tuple(row)[1:] for row in skill_demand(cleaned, dictionary).collect()}
    assert got == {"SQL": (3, 20.0, 75.0, "Databases"), "R": (2, 40.0, 50.0, "Other")}


def _card(inner: str) -> str:
    return f'<li class="clearfix job-bx wht-shd-bx">{inner}</li>'
