"""Operators over the typed public postings dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.levels import level_from_title
from hirelens.functions.salary import salary_band

DEFAULT_COUNTRY = "United States"
DEFAULT_ROLE = "Data Analyst"


def adapt_dataset(typed: DataFrame, level_from: str = "job_title_short") -> DataFrame:
    """Dataset postings in the cleaned-postings shape the dashboard reads.

    The role bucket replaces the full title, the location, salary and skills
    take the cleaned names, the salary gets its band and the level comes
    from the ``level_from`` column (the role bucket by default; the full
    ``job_title`` reads seniority from the posting's own words). Skills and
    cities are used as written.
    """
    return typed.select(
        F.col("job_title_short").alias("job_title"),
        F.col("job_location").alias("location"),
        F.col("salary_year_avg").alias("salary_usd"),
        F.col("job_skills").alias("required_skills"),
        F.col("job_country").alias("country"),
        salary_band(F.col("salary_year_avg")).alias("salary_band"),
        level_from_title(F.col(level_from)).alias("experience_level"),
        "company_name",
        "job_posted_date",
        "job_via",
        "job_schedule_type",
        "job_work_from_home",
        "job_no_degree_mention",
        "job_health_insurance",
        "job_country",
        "salary_rate",
        "salary_hour_avg",
    )


def filter_segment(
    typed: DataFrame,
    country: str = DEFAULT_COUNTRY,
    role: str = DEFAULT_ROLE,
    salaried: bool = False,
) -> DataFrame:
    """Postings of one country and role bucket, exact and case-sensitive.

    With ``salaried`` only postings with an annual salary remain. The filter
    is a plain predicate, so it reaches the Parquet scan.
    """
    cond = (F.col("job_country") == F.lit(country)) & (F.col("job_title_short") == F.lit(role))
    if salaried:
        cond = cond & F.col("salary_year_avg").isNotNull()
    return typed.where(cond)


def calendar_columns(typed: DataFrame) -> DataFrame:
    """Month number, English month abbreviation and year-month of each posting."""
    ts = F.col("job_posted_date")
    return typed.select(
        ts,
        F.month(ts).alias("month_no"),
        F.date_format(ts, "MMM").alias("month_str"),
        F.date_format(ts, "yyyy-MM").alias("month"),
    )


def explode_skills(typed: DataFrame, keep=None) -> DataFrame:
    """One row per skill mention, repeats within a posting kept.

    Postings with no skills give no rows. ``keep`` names the posting columns
    to copy onto each mention.
    """
    keep = list(keep) if keep is not None else [
        "job_title_short",
        "job_country",
        "job_location",
        "company_name",
        "salary_year_avg",
        "job_posted_date",
    ]
    return typed.select(*keep, F.explode("job_skills").alias("skill"))
