"""Whole jobs: the dashboard job's source choice and the analysis jobs' outputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from hirelens.plans import dataset_reports as dr
from hirelens.plans.dashboard import typed_dataset
from hirelens.plans.notebooks import exploratory_job, skill_trends_job
from hirelens.sources.postings import read_postings_csv

from .conftest import normalised


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_analysis_jobs_write_every_report(spark, tiny):
    typed = typed_dataset(spark, tiny)
    folder = _folder()
    result = exploratory_job(typed, f"{folder}/explore")
    assert len(result.reports) == 16 and all(os.path.isdir(p) for p in result.reports.values())
    histogram = spark.read.parquet(result.reports["salary_histogram"])
    assert normalised(histogram.collect()) == normalised(dr.salary_histogram(spark, tiny).collect())
    assert read_postings_csv(spark, result.export_path).count() == result.main.count()

    families = spark.read.parquet(f"{tiny}/skill_families.parquet")
    trends = skill_trends_job(typed, families, f"{folder}/trends")
    assert len(trends.reports) == 10
    pairs = spark.read.parquet(trends.reports["top_skill_pairs"])
    assert normalised(pairs.collect()) == normalised(dr.top_skill_pairs(spark, tiny).collect())
    summary = read_postings_csv(spark, trends.export_path)
    assert summary.columns[0] == "rank" and summary.count() == trends.main.count()
