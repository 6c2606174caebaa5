"""The job that counts each vacancy once, however often it is advertised."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import cleaning as ops
from hirelens.operators import vacancies
from hirelens.plans.cleaning import CLEANED_COLUMNS, Dictionaries, conform_feed, normalise
from hirelens.plans.workspace import run_folder
from hirelens.sources.postings import conform_schema, read_raw_postings
from hirelens.sources.tables import RAW_POSTINGS, load_table

log = logging.getLogger(__name__)


def distinct_vacancies_job(raw: DataFrame, d: Dictionaries, folder: str) -> DataFrame:
    """Clean ``raw``, write its postings to ``folder``/postings and its vacancies to
    ``folder``/vacancies, log how many postings repeat a vacancy, and return the vacancies."""
    spark = raw.sparkSession
    cleaned = ops.handle_missing(normalise(ops.dedupe(read_raw_postings(conform_schema(raw))), d))
    cleaned = cleaned.withColumn("skill_count", ops.skill_count(F.col("required_skills"))).select(*CLEANED_COLUMNS)
    # Stored with their numbers, so that every later step sees the same ones.
    cleaned.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/postings")
    vacancies.distinct_vacancies(spark.read.parquet(f"{folder}/postings")).write.parquet(f"{folder}/vacancies")
    found = spark.read.parquet(f"{folder}/vacancies")
    total, different = found.agg(F.coalesce(F.sum("postings"), F.lit(0)), F.count(F.lit(1))).first()
    log.info("%d of %d postings repeat another one's vacancy", total - different, total)
    return found


def distinct_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vacancies behind the postings of both scraped sources."""
    both = conform_schema(load_table(spark, data_dir, RAW_POSTINGS)).unionByName(conform_feed(spark, data_dir))
    return distinct_vacancies_job(both, Dictionaries.load(spark, data_dir), run_folder(spark, "distinct_vacancies"))
