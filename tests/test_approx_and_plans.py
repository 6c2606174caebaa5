"""Approximate reports against exact brute force, and plan properties."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from hirelens.plans import cleaning, dashboard, dataset_reports
from hirelens.plans.dashboard import typed_dataset


def _within_rank(values, got, target_rank, n):
    """``got`` is one of ``values`` whose 1-based rank is within 0.01*n + 1 of
    ``target_rank``."""
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target_rank) for r in ranks) <= 0.01 * n + 1


def test_approx_dashboard_medians(spark, sf001):
    approx = dashboard.approx_dashboard_medians(spark, sf001)
    exact = dashboard.dashboard_cube(spark, sf001)
    keys = ["skill", "role", "city", "experience_level"]
    joined = approx.alias("a").join(exact.alias("e"), [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys])
    row = joined.agg(
        F.count_if(F.col("a.job_count") != F.col("e.job_count")).alias("count_diff"),
        F.count_if(~F.col("a.avg_salary").eqNullSafe(F.col("e.avg_salary"))).alias("avg_diff"),
        F.count_if(~F.col("a.pct_of_postings").eqNullSafe(F.col("e.pct_of_postings"))).alias("pct_diff"),
        F.count_if(F.col("a.median_salary").isNull() != F.col("e.median_salary").isNull()).alias("null_diff"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row["n"] == exact.count() == approx.count()
    assert row["count_diff"] == row["avg_diff"] == row["pct_diff"] == row["null_diff"] == 0


def test_approx_skill_medians_are_near_rank(spark, sf001):
    approx = {r.skill: (r.salary_count, r.median_salary)
              for r in dataset_reports.approx_skill_salary_stats(spark, sf001).collect()}
    seg = typed_dataset(spark, sf001).where(
        (F.col("job_country") == "United States") & (F.col("job_title_short") == "Data Analyst")
        & F.col("salary_year_avg").isNotNull())
    salaries = seg.select(F.explode("job_skills").alias("skill"), "salary_year_avg").groupBy("skill").agg(
        F.sort_array(F.collect_list("salary_year_avg")).alias("v")).collect()
    assert {r.skill for r in salaries} == set(approx)
    for r in salaries:
        n = len(r.v)
        count, median = approx[r.skill]
        assert count == n
        assert _within_rank(r.v, median, (n + 1) / 2, n)


def test_approx_quartiles_are_near_rank(spark, sf001):
    got = {r.job_title_short: r for r in dataset_reports.approx_role_salary_quartiles(spark, sf001).collect()}
    us = typed_dataset(spark, sf001).where((F.col("job_country") == "United States") & F.col("salary_year_avg").isNotNull())
    exact = us.groupBy("job_title_short").agg(F.sort_array(F.collect_list("salary_year_avg")).alias("v")).collect()
    assert {r.job_title_short for r in exact} == set(got)
    for r in exact:
        n = len(r.v)
        g = got[r.job_title_short]
        assert g.n == n and g.q1 <= g.median <= g.q3
        for p, value in ((0.25, g.q1), (0.5, g.median), (0.75, g.q3)):
            assert _within_rank(r.v, value, p * (n - 1) + 1, n)


def test_approx_distinct_overview(spark, sf001):
    got = {r.job_country: r for r in dataset_reports.approx_distinct_overview(spark, sf001).collect()}
    typed = typed_dataset(spark, sf001).where(F.col("job_country").isNotNull())
    exact = typed.groupBy("job_country").agg(
        F.count(F.lit(1)).alias("postings"),
        F.countDistinct("company_name").alias("companies"),
        F.size(F.array_distinct(F.flatten(F.collect_list("job_skills")))).alias("skills"),
    ).collect()
    assert {r.job_country for r in exact} == set(got)
    for r in exact:
        g = got[r.job_country]
        assert g.postings == r.postings
        for field in ("companies", "skills"):
            assert math.isclose(g[field], r[field], rel_tol=0.05) and (g[field] == 0) == (r[field] == 0)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "report",
    [dashboard.dashboard_cube, dataset_reports.skill_summary, dataset_reports.skill_cooccurrence,
     cleaning.cleaned_postings, dataset_reports.monthly_skill_share],
)
def test_no_python_in_the_reports(spark, sf001, report):
    plan = _plan(report(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_flagship_reads_only_what_it_needs(spark, sf001):
    df = dashboard.dashboard_cube(spark, sf001)
    schemas = [line for line in _plan(df).splitlines() if line.startswith("ReadSchema:")]
    assert len(schemas) == 1
    assert schemas[0] == (
        "ReadSchema: struct<job_title_short:string,job_location:string,salary_year_avg:double,job_skills:string>"
    )


def test_segment_filter_reaches_the_scan(spark, sf001):
    plan = _plan(dataset_reports.filter_segment(spark, sf001))
    assert "PushedFilters: [IsNotNull(job_country), IsNotNull(job_title_short), EqualTo(job_country,United States)" in plan
