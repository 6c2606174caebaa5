"""One current row per posting across repeated scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import posted_on
from hirelens.functions.text import strip


def has_url(column: str = "source_url"):
    return F.coalesce(strip(F.col(column)) != "", F.lit(False))


def scraped_once(cleaned: DataFrame) -> DataFrame:
    """Cleaned postings as rows of the current table, each seen on one day only."""
    return cleaned.withColumns({
        "first_scraped": F.col("scraped_date"),
        "last_scraped": F.col("scraped_date"),
        "posted_on": posted_on(F.col("posting_date"), F.col("scraped_date")),
    })


def merge_scrapes(rows: DataFrame) -> DataFrame:
    """One row per ``source_url``: the latest scraped one whole, the smallest in column order where
    several are, with the first and last day seen and the earliest posting day.

    ``rows`` has the columns that :func:`scraped_once` gives and may hold results of earlier merges.
    The order of merges doesn't matter, and merging the same rows again changes nothing. Both
    aggregations combine before they shuffle, so a posting scraped very often is no large group.
    """
    seen = ["first_scraped", "last_scraped", "posted_on"]
    whole = [name for name in rows.columns if name not in seen]
    span = [F.min("first_scraped").alias("first_scraped"), F.max("last_scraped").alias("last_scraped"), F.min("posted_on").alias("posted_on")]
    days = rows.groupBy("source_url", "scraped_date").agg(F.min(F.struct(*whole)).alias("row"), *span)
    # A struct orders a missing date before every other one.
    latest = F.max_by("row", F.struct("scraped_date")).alias("row")
    return days.groupBy("source_url").agg(latest, *span).select("row.*", *seen)
