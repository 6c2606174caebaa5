"""The daily check that every portal's pages still give all their fields."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.field_health import field_health
from hirelens.plans.refresh import all_scraped
from hirelens.plans.workspace import run_folder
from hirelens.sources.postings import RAW_COLUMNS, read_raw_postings

log = logging.getLogger(__name__)

CHECKED_FIELDS = tuple(name for name in RAW_COLUMNS if name not in ("source_portal", "scraped_date"))


def scrape_health_job(raw: DataFrame, folder: str, min_postings: int = 20, min_rise: float = 30.0) -> DataFrame:
    """Write the health of every portal, day and field under ``folder`` and log the alarms of the latest day."""
    field_health(read_raw_postings(raw), CHECKED_FIELDS, min_postings, min_rise).write.parquet(folder)
    health = raw.sparkSession.read.parquet(folder)
    latest = health.agg(F.max("scraped_date")).first()[0]
    # At most one row for each portal and field.
    for row in health.where(F.col("alarm") & (F.col("scraped_date") == F.lit(latest))).collect():
        log.warning("%s: %s is missing in %.0f%% of the postings of %s, usually in %.0f%%", row.source_portal, row.field, row.missing_pct, latest, row.usual_pct)
    return health


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fields per portal and day over all scraped sources, with alarms for sudden rises."""
    return scrape_health_job(all_scraped(spark, data_dir), run_folder(spark, "scrape_health"))
