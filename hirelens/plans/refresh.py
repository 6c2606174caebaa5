"""The recurring job that keeps the table of current postings.

Each run cleans what was scraped since the last one and writes only that, merged to one row
per posting, beside what earlier runs wrote; readers merge these few parts. Every
``MOST_PARTS`` runs, all parts are merged into one. No part is ever changed, so readers are
never interrupted and a failed run can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.current_postings import has_url, merge_scrapes, scraped_once
from hirelens.plans.cleaning import Dictionaries, clean, conform_feed
from hirelens.plans.extraction import extract_portal_pages
from hirelens.plans.workspace import run_folder
from hirelens.sources.postings import RAW_COLUMNS, conform_schema
from hirelens.sources.tables import RAW_POSTINGS, load_table


MOST_PARTS = 10
"""Runs whose results readers merge, at most."""


def _parts(spark: SparkSession, folder: str) -> list[str]:
    """The folders of the runs that the table of ``folder`` consists of, its own included."""
    return [row["folder"] for row in spark.read.parquet(f"{folder}/parts").collect()]


def current_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per posting as of the run that wrote ``folder``."""
    parts = _parts(spark, folder)
    rows = spark.read.parquet(*[f"{part}/matched" for part in parts])
    return rows if len(parts) == 1 else merge_scrapes(rows)


def postings_without_url(spark: SparkSession, folder: str) -> DataFrame:
    """The different postings that can't be matched, as of the run that wrote ``folder``."""
    parts = _parts(spark, folder)
    rows = spark.read.parquet(*[f"{part}/without_url" for part in parts])
    return rows if len(parts) == 1 else rows.dropDuplicates()


def refresh_postings_job(scraped: DataFrame, d: Dictionaries, folder: str, previous: str | None = None) -> DataFrame:
    """Clean ``scraped`` and add it to the table of ``previous``, the ``folder`` of an earlier run.

    Returns the current postings; :func:`current_postings` and :func:`postings_without_url` read
    both tables of a run's folder. The folders of the last ``2 * MOST_PARTS`` runs must be kept."""
    spark = scraped.sparkSession
    clean(scraped, d).write.parquet(f"{folder}/cleaned")
    cleaned = spark.read.parquet(f"{folder}/cleaned")
    matched, unmatched = scraped_once(cleaned.where(has_url())), cleaned.where(~has_url())
    parts = _parts(spark, previous) if previous else []
    if len(parts) >= MOST_PARTS:
        matched = matched.unionByName(current_postings(spark, previous))
        unmatched = unmatched.unionByName(postings_without_url(spark, previous))
        parts = []
    merge_scrapes(matched).write.parquet(f"{folder}/matched")
    unmatched.dropDuplicates().write.parquet(f"{folder}/without_url")
    spark.createDataFrame([(part,) for part in [*parts, folder]], "folder string").coalesce(1).write.parquet(f"{folder}/parts")
    return current_postings(spark, folder)


def all_scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows of every scraped source: both feeds and the stored pages of further portals."""
    scraped = conform_schema(load_table(spark, data_dir, RAW_POSTINGS)).unionByName(conform_feed(spark, data_dir))
    return scraped.unionByName(extract_portal_pages(spark, data_dir).select(*RAW_COLUMNS))


def refresh_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings of all scraped sources."""
    scraped = all_scraped(spark, data_dir)
    return refresh_postings_job(scraped, Dictionaries.load(spark, data_dir), run_folder(spark, "refresh_postings"))
