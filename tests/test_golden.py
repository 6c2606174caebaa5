"""The six-posting golden table, small enough to check by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelens.operators import dataset, skill_reports, trends

SCHEMA = (
    "job_title_short string, job_title string, job_location string, job_via string, job_schedule_type string, "
    "job_work_from_home boolean, job_posted_date timestamp_ntz, job_no_degree_mention boolean, "
    "job_health_insurance boolean, job_country string, salary_rate string, salary_year_avg double, "
    "salary_hour_avg double, company_name string, job_skills array<string>"
)

# (city, month, skills, salary)
POSTINGS = [
    ("Austin", 1, ["sql", "excel"], 80000.0),
    ("Austin", 1, ["sql"], 90001.0),
    ("Austin", 2, [], 70000.0),
    (None, 2, ["sql", "python"], None),
    ("Boston", 3, ["python", "python", "sql"], 100000.0),
    ("Boston", 3, ["excel"], None),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        ("Data Analyst", "Data Analyst", city, None, None, None, dt.datetime(2023, month, 5), None, None,
         "United States", None, salary, None, f"Company {i}", skills)
        for i, (city, month, skills, salary) in enumerate(POSTINGS)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_monthly_shares_and_growth(golden):
    shares = trends.monthly_skill_share(golden, top_n=5)
    got = {(r.skill, r.month_no): r.pct for r in shares.collect()}
    assert got == {
        ("sql", 1): 100.0, ("sql", 2): 50.0, ("sql", 3): 50.0,
        ("python", 1): 0.0, ("python", 2): 50.0, ("python", 3): 100.0,
        ("excel", 1): 50.0, ("excel", 2): 0.0, ("excel", 3): 50.0,
    }
    mom = {(r.skill, r.month_no): r.mom_pct for r in trends.skill_mom_change(shares).collect()}
    assert mom == {
        ("sql", 1): None, ("sql", 2): -50.0, ("sql", 3): 0.0,
        ("python", 1): None, ("python", 2): None, ("python", 3): 100.0,
        ("excel", 1): None, ("excel", 2): -100.0, ("excel", 3): None,
    }
    growth = trends.skill_net_growth(shares)
    assert {r.skill: r.net_growth for r in growth.collect()} == {"sql": -50.0, "excel": 0.0, "python": None}
    movers = [tuple(r) for r in trends.skill_movers(growth).collect()]
    assert movers == [("falling", 1, "sql", -50.0)]


def test_cooccurrence(golden):
    edges = {(r.skill_a, r.skill_b): r.co_occurrences for r in trends.skill_cooccurrence(golden).collect()}
    assert edges[("sql", "sql")] == 4 and edges[("python", "python")] == 3 and edges[("excel", "excel")] == 2
    assert edges[("sql", "python")] == edges[("python", "sql")] == 3
    assert edges[("sql", "excel")] == edges[("excel", "sql")] == 1
    assert edges[("python", "excel")] == edges[("excel", "python")] == 0
    assert len(edges) == 9
    pairs = [tuple(r) for r in trends.top_skill_pairs(trends.skill_cooccurrence(golden)).collect()]
    assert pairs == [(1, "sql + python", 3), (2, "sql + excel", 1), (3, "python + excel", 0)]


def test_optimal_skills(spark, golden):
    families = spark.createDataFrame([("sql", "Databases"), ("python", "Programming")], "skill string, family string")
    got = {r.skill: (r.skill_pct, r.median_salary, r.category)
           for r in skill_reports.optimal_skills(golden, families).collect()}
    assert got == {"sql": (75.0, 90001.0, "Databases"), "python": (50.0, 100000.0, "Programming"),
                   "excel": (25.0, 80000.0, "Other")}


def test_skill_summary_ranks_every_skill(golden):
    rows = [tuple(r) for r in skill_reports.skill_summary(golden).orderBy("rank").collect()]
    assert rows == [
        (1, "sql", 4, 66.7, 90001.0, 3),
        (2, "python", 3, 50.0, 100000.0, 2),
        (3, "excel", 2, 33.3, 80000.0, 1),
    ]


def test_histogram_bins_sum_to_salaries(golden):
    from hirelens.operators.salaries import salary_histogram

    bins = salary_histogram(golden).collect()
    assert len(bins) == 40 and sum(b.postings for b in bins) == 4
    assert bins[0].bin_lo == 70000.0 and bins[-1].bin_hi == 100000.0 and bins[-1].postings == 1


def test_histogram_of_one_value_and_of_none(spark, golden):
    from hirelens.operators.salaries import salary_describe, salary_density, salary_histogram

    one = golden.where(F.col("salary_year_avg") == 80000.0)
    bins = salary_histogram(one).collect()
    assert sum(b.postings for b in bins) == 1 and bins[0].bin_lo == 79999.5 and bins[-1].bin_hi == 80000.5
    none = golden.where(F.col("salary_year_avg").isNull())
    assert salary_histogram(none).count() == 0
    assert salary_density(one).count() == 0
    d = salary_describe(none).collect()[0]
    assert d["count"] == 0 and d["mean"] is None and d["std"] is None


def test_levels_can_come_from_the_full_title(golden):
    titled = golden.withColumn("job_title", F.lit("Senior Data Analyst"))
    levels = {r.experience_level for r in dataset.adapt_dataset(titled, level_from="job_title").collect()}
    assert levels == {"Senior"}


def test_trends_can_keep_years_apart(spark, golden):
    later = golden.withColumn("job_posted_date", F.col("job_posted_date") + F.expr("INTERVAL 1 YEAR"))
    both = golden.unionByName(later)
    shares = trends.monthly_skill_share(both, top_n=5, grain="year_month").collect()
    assert {(r.month_no, r.month_label) for r in shares} == {
        (202301, "2023-01"), (202302, "2023-02"), (202303, "2023-03"),
        (202401, "2024-01"), (202402, "2024-02"), (202403, "2024-03"),
    }
    assert {(r.skill, r.month_no): r.pct for r in shares}[("sql", 202402)] == 50.0
    counts = trends.monthly_skill_counts(both, grain="year_month").collect()
    assert len(counts) == 6 * 3 and sum(r.mentions for r in counts) == 2 * 9
    pooled = trends.monthly_skill_counts(both).collect()
    assert len(pooled) == 3 * 3 and sum(r.mentions for r in pooled) == 2 * 9
