"""Jobs and reports that learn from the stored dataset: roles, pay and the order of skills.

Each function takes ``(spark, data_dir)``; the ``*_job`` functions take their input and the
folder to write under.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.levels import level_from_title
from hirelens.functions.text import collapse_whitespace, strip
from hirelens.operators.cleaning import FILL_DEFAULTS, NOT_LISTED, name_skills, normalise_locations
from hirelens.operators.pay_factors import skill_pay_factors
from hirelens.operators.roadmap import skill_sets
from hirelens.operators.roadmap import upskilling_roadmap as roadmap
from hirelens.operators.role_model import RoleModel, assign_roles, learn_roles
from hirelens.operators.salary_estimates import estimate_errors
from hirelens.operators.salary_estimates import estimate_salaries as estimates
from hirelens.plans.cleaning import Dictionaries, clean_all_sources
from hirelens.plans.dashboard import typed_dataset
from hirelens.plans.refresh import refresh_postings
from hirelens.plans.workspace import run_folder
from hirelens.sources.tables import DATASET_POSTINGS, load_table

log = logging.getLogger(__name__)

UNIFIED_COLUMNS = (
    "source", "job_title", "role", "company_name", "city", "country", "skills", "experience_level", "salary_usd", "posted_on", "source_url",
)


def upskilling_roadmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each role, the order in which to learn skills so that every new one opens the most postings."""
    return roadmap(skill_sets(typed_dataset(spark, data_dir)), run_folder(spark, "upskilling_roadmap"))


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each skill adds to pay while role, country and the other skills stay the same."""
    return skill_pay_factors(typed_dataset(spark, data_dir))


def estimate_salaries_job(postings: DataFrame, folder: str) -> DataFrame:
    """Write ``postings`` with their estimated salary to ``folder``/estimates and the errors per role
    to ``folder``/errors, log the latter for the roles with most salaries, and return the estimates."""
    spark = postings.sparkSession
    estimates(postings).write.parquet(f"{folder}/estimates")
    estimated = spark.read.parquet(f"{folder}/estimates")
    estimate_errors(estimated).write.parquet(f"{folder}/errors")
    for row in spark.read.parquet(f"{folder}/errors").orderBy(F.desc("postings"), "role").limit(50).collect():
        log.info("%s: error %.3f, with the role's median %.3f, over %d salaries", row.role, row.error, row.median_error, row.postings)
    return estimated


def estimate_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored posting with an annual salary estimated from those of other postings."""
    estimated = estimate_salaries_job(typed_dataset(spark, data_dir), run_folder(spark, "estimate_salaries"))
    return estimated.select("job_title_short", "job_country", "job_location", "company_name", "job_skills", "salary_year_avg", "estimated_salary")


def role_model(spark: SparkSession, data_dir: str, folder: str) -> RoleModel:
    """Learn the roles of titles from the stored dataset, keep them under ``folder`` and log how well
    they carry over. Later runs need :meth:`RoleModel.load` only."""
    right = learn_roles(load_table(spark, data_dir, DATASET_POSTINGS), folder)
    if right is not None:
        log.info("role right for %.1f%% of the postings whose titles were left out of learning", 100 * right)
    return RoleModel.load(spark, folder)


def classify_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned title of both scraped sources with its postings and the dataset role it belongs to."""
    model = role_model(spark, data_dir, run_folder(spark, "classify_roles"))
    titles = clean_all_sources(spark, data_dir).groupBy("job_title").agg(F.count(F.lit(1)).alias("postings"))
    return assign_roles(titles, model)


def _unified_scraped(current: DataFrame, model: RoleModel) -> DataFrame:
    """Current scraped postings in the common columns. Each different title is judged once."""
    roles = assign_roles(current.select("job_title").distinct(), model)
    pieces = F.transform(F.split("required_skills", ","), strip)
    listed = F.filter(pieces, lambda piece: (piece != "") & (piece != NOT_LISTED))
    rows = current.withColumns({"source": F.lit("scraped"), "city": F.col("location"), "skills": listed})
    return rows.join(roles, "job_title", "left").select(*UNIFIED_COLUMNS)


def _unified_stored(typed: DataFrame, d: Dictionaries) -> DataFrame:
    """Different postings of the dataset in the common columns."""
    rows = normalise_locations(typed.dropDuplicates(), d.city_aliases, "job_location", "city")
    names = F.transform(F.coalesce("job_skills", F.array().cast("array<string>")), strip)
    rows = name_skills(rows.withColumn("_names", F.filter(names, lambda name: name != "")), d.skills, "_names", "skills")
    company = collapse_whitespace(F.col("company_name"))
    return rows.select(
        F.lit("stored").alias("source"),
        collapse_whitespace(F.col("job_title")).alias("job_title"),
        F.col("job_title_short").alias("role"),
        F.when(company == "", FILL_DEFAULTS["company_name"]).otherwise(company).alias("company_name"),
        "city",
        F.coalesce("job_country", F.lit("Other")).alias("country"),
        "skills",
        level_from_title(F.col("job_title_short")).alias("experience_level"),
        F.col("salary_year_avg").alias("salary_usd"),
        F.to_date("job_posted_date").alias("posted_on"),
        F.lit(None).cast("string").alias("source_url"),
    )


def unify_postings_job(current: DataFrame, typed: DataFrame, d: Dictionaries, model: RoleModel, folder: str) -> DataFrame:
    """Write current scraped postings and those of the typed dataset as one table under ``folder``,
    log its postings per source and role, and return it."""
    both = _unified_scraped(current, model).unionByName(_unified_stored(typed, d))
    both.withColumn("skills", F.array_sort(F.array_distinct("skills"))).write.parquet(folder)
    unified = current.sparkSession.read.parquet(folder)
    for row in unified.groupBy("source", "role").count().orderBy(F.desc("count"), "source", "role").limit(100).collect():
        log.info("%s, %s: %d postings", row["source"], row["role"], row["count"])
    return unified


def unify_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All postings, scraped and stored, with common roles, skill names, cities and levels."""
    folder = run_folder(spark, "unify_postings")
    model = role_model(spark, data_dir, f"{folder}/roles")
    d = Dictionaries.load(spark, data_dir)
    return unify_postings_job(refresh_postings(spark, data_dir), typed_dataset(spark, data_dir), d, model, f"{folder}/postings")
