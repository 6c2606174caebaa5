"""Dashboard reports over the stored public postings dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import dashboard as cube_ops
from hirelens.operators.dataset import adapt_dataset
from hirelens.plans.sql_fragments import TYPED_DATASET_CTE, pct_sql, round_even_sql, title_level_sql
from hirelens.sources.postings import read_dataset_postings
from hirelens.sources.tables import DATASET_POSTINGS, load_table


def typed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dataset with typed posting times and decoded skills."""
    return read_dataset_postings(load_table(spark, data_dir, DATASET_POSTINGS))


def adapted_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return adapt_dataset(typed_dataset(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per skill, role, city and level of the dataset: mentions, pay and share."""
    return cube_ops.dashboard_cube(adapted_dataset(spark, data_dir))


def approx_dashboard_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard aggregate with sketch-based medians for very large groups."""
    return cube_ops.dashboard_cube(adapted_dataset(spark, data_dir), approx=True)


def dashboard_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifteen rows of the dashboard aggregate in published order."""
    return cube_ops.dashboard_preview(dashboard_cube(spark, data_dir))


_DASHBOARD_GROUPS_SQL = f"""
WITH {TYPED_DATASET_CTE},
adapted AS (
  SELECT job_title_short AS role, job_location AS city, {title_level_sql('job_title_short')} AS experience_level,
         salary_year_avg AS salary, job_skills AS skills
  FROM typed
),
mentions AS (
  SELECT unnest(list_filter(skills, lambda s: s IS NOT NULL AND s <> '')) AS skill, role, city, experience_level, salary
  FROM adapted
),
totals AS (SELECT role, city, count(*) AS postings FROM adapted GROUP BY role, city),
groups AS (
  SELECT skill, role, city, experience_level, count(role) AS job_count,
         avg(salary) AS avg_s, median(salary) AS med_s
  FROM mentions GROUP BY skill, role, city, experience_level
),
cube AS (
  SELECT g.skill, g.role, g.city, g.experience_level, g.job_count,
         {round_even_sql('g.avg_s', 0)} AS avg_salary,
         {round_even_sql('g.med_s', 0)} AS median_salary,
         {round_even_sql(pct_sql('g.job_count', 't.postings'), 1)} AS pct_of_postings
  FROM groups g LEFT JOIN totals t
    ON g.role IS NOT DISTINCT FROM t.role AND g.city IS NOT DISTINCT FROM t.city
)"""

# SQL stating what the dashboard aggregate over dataset postings returns.
DASHBOARD_CUBE_SQL = _DASHBOARD_GROUPS_SQL + "\nSELECT * FROM cube"

# SQL stating what the first fifteen rows in published order are.
DASHBOARD_PREVIEW_SQL = (
    _DASHBOARD_GROUPS_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY role ASC NULLS LAST, job_count DESC, skill ASC NULLS LAST,
                                city ASC NULLS LAST, experience_level ASC NULLS LAST) AS INTEGER) AS row_no,
       skill, role, city, experience_level, job_count, avg_salary, median_salary, pct_of_postings
FROM cube
ORDER BY row_no
LIMIT 15"""
)
