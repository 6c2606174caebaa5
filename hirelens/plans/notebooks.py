"""The two analysis jobs: exploratory market analysis and skill trends.

Both decode the stored dataset once and write the decoded rows as Parquet to
the shared folder, so each of their many reports scans only the decoded columns
and rows it needs instead of re-parsing skill lists and dates, and a lost
executor costs no re-decoding. Every report is written as its own Parquet table
under the job's output folder, so no report passes through the driver, and
the job ends by writing its export file.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import dataset as ds
from hirelens.operators import market, salaries, skill_reports, trends
from hirelens.plans.dashboard import typed_dataset
from hirelens.plans.workspace import run_folder
from hirelens.sources.sinks import write_csv
from hirelens.sources.tables import SKILL_FAMILIES, load_table

log = logging.getLogger(__name__)


@dataclass
class NotebookResult:
    """The job's main table, the folder of each other report, and where the
    export was written."""

    main: DataFrame
    reports: dict = field(default_factory=dict)
    export_path: str = ""


def write_reports(reports: dict, folder: str) -> dict:
    """Write each report as a Parquet table ``folder/<name>``; their paths."""
    paths = {}
    for name, df in reports.items():
        paths[name] = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def decoded_dataset(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The decoded dataset, written once to ``folder/decoded`` and read from there."""
    path = f"{folder}/decoded"
    typed_dataset(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def exploratory_job(typed: DataFrame, folder: str) -> NotebookResult:
    """Market, salary and skill reports over the decoded dataset, each written
    under ``folder``, ending in the flat skill-role-city export written as
    CSV to ``folder/skill_role_city_export``."""
    segment = ds.filter_segment(typed)
    us = typed.where(F.col("job_country") == ds.DEFAULT_COUNTRY)
    salaried = ds.filter_segment(typed, salaried=True)
    stats = skill_reports.skill_salary_stats(salaried)
    shares = skill_reports.role_skill_share(us)
    reports = {
        "dataset_overview": market.dataset_overview(typed),
        "role_counts": market.role_counts(typed),
        "top_countries": market.top_countries(typed),
        "benefit_shares": market.benefit_shares(typed),
        "top_cities": market.top_cities(segment),
        "top_companies": market.top_companies(segment),
        "company_monthly_hiring": market.company_monthly_hiring(segment),
        "salary_box_by_role": salaries.salary_box_by_role(us),
        "salary_histogram": salaries.salary_histogram(segment),
        "salary_density": salaries.salary_density(segment),
        "salary_describe": salaries.salary_describe(segment),
        "role_skill_share": shares,
        "top_skills_per_role": skill_reports.top_skills_per_role(shares, us),
        "skill_salary_stats": stats,
        "top_paid_skills": skill_reports.top_paid_skills(stats),
        "top_demanded_skills": skill_reports.top_demanded_skills(stats),
    }
    paths = write_reports(reports, f"{folder}/reports")
    export = skill_reports.skill_role_city_export(us)
    export_path = f"{folder}/skill_role_city_export"
    write_csv(export.orderBy("skill", "role", "city"), export_path)
    log.info("exploratory analysis: %d reports, export written to %s", len(paths), export_path)
    return NotebookResult(export, paths, export_path)


def skill_trends_job(typed: DataFrame, families: DataFrame, folder: str) -> NotebookResult:
    """Monthly shares, co-occurrence, pay versus demand and growth over the
    segment, each written under ``folder``, ending in the ranked skill summary
    written as CSV to ``folder/skill_summary``."""
    segment = ds.filter_segment(typed)
    salaried = ds.filter_segment(typed, salaried=True)
    top10 = trends.monthly_skill_share(segment, top_n=10)
    growth = trends.skill_net_growth(top10)
    edges = trends.skill_cooccurrence(segment)
    optimal = skill_reports.optimal_skills(salaried, families)
    reports = {
        "segment_counts": segment.agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_if(F.size("job_skills") > 0).alias("with_skills"),
            F.count("salary_year_avg").alias("with_salary"),
        ),
        "monthly_skill_counts": trends.monthly_skill_counts(segment),
        "monthly_skill_share": trends.monthly_skill_share(segment, top_n=5),
        "skill_cooccurrence": edges.select("skill_a", "skill_b", "co_occurrences"),
        "top_skill_pairs": trends.top_skill_pairs(edges),
        "optimal_skills": optimal,
        "skill_quadrants": skill_reports.skill_quadrants(optimal),
        "skill_mom_change": trends.skill_mom_change(top10),
        "skill_net_growth": growth,
        "skill_movers": trends.skill_movers(growth),
    }
    paths = write_reports(reports, f"{folder}/reports")
    summary = skill_reports.skill_summary(segment)
    summary_path = f"{folder}/skill_summary"
    write_csv(summary.orderBy("rank"), summary_path)
    log.info("skill trends: %d reports, summary written to %s", len(paths), summary_path)
    return NotebookResult(summary, paths, summary_path)


# --- entry functions -------------------------------------------------------------

def exploratory_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory analysis job; returns the skill-role-city export rows."""
    folder = run_folder(spark, "exploratory_notebook")
    return exploratory_job(decoded_dataset(spark, data_dir, folder), folder).main


def skill_trends_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skill trends job; returns the ranked skill summary rows."""
    folder = run_folder(spark, "skill_trends_notebook")
    families = load_table(spark, data_dir, SKILL_FAMILIES)
    return skill_trends_job(decoded_dataset(spark, data_dir, folder), families, folder).main
