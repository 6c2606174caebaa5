"""Access to the stored Parquet tables of a data folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the data
folder. Reading goes through ``spark.read.parquet`` so that filters and
column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DATASET_POSTINGS = "dataset_postings"
RAW_POSTINGS = "raw_postings"
FEED_POSTINGS = "feed_postings"
JOB_PAGES = "job_pages"
SKILL_DICTIONARY = "skill_dictionary"
SKILL_FAMILIES = "skill_families"
CITY_ALIASES = "city_aliases"
CITY_COUNTRIES = "city_countries"


# Tables whose rows carry heavy per-row work before any shuffle (skill-list
# decoding, page parsing). Scraped postings are shuffled for de-duplication
# right after the scan, so their normalisation already runs spread out.
SPREAD_TABLES = frozenset({DATASET_POSTINGS, JOB_PAGES})


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer splits
    than there are cores, as a table stored in one large file does.

    Filters and column selections still reach the scan below the
    repartition. Tables stored in many files already arrive in many splits
    and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``data_dir``; the dataset and the stored
    pages are spread over all cores (see :func:`spread`)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if name in SPREAD_TABLES else df
