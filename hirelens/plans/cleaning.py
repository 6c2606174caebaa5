"""The cleaning job for scraped postings, and its steps as reports.

``clean_postings`` turns raw scraped postings into deduplicated, normalised
postings: canonical cities and countries, canonical skills, salaries in US
dollars with bands, experience levels, default labels and a skill count.
The job reports what it removed and how much salary data there is, using
observed metrics gathered during the write itself, so the report costs no
extra pass over the data.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.dates import posted_on
from hirelens.operators import cleaning as ops
from hirelens.plans.workspace import run_folder
from hirelens.sources.postings import RAW_COLUMNS, conform_schema, read_postings_csv, read_raw_postings
from hirelens.sources.sinks import write_csv
from hirelens.sources.tables import (
    CITY_ALIASES,
    CITY_COUNTRIES,
    FEED_POSTINGS,
    RAW_POSTINGS,
    SKILL_DICTIONARY,
    load_table,
)

log = logging.getLogger(__name__)

CLEANED_COLUMNS = RAW_COLUMNS + ("country", "salary_usd", "salary_band", "skill_count")


@dataclass
class Dictionaries:
    """The three lookup tables the cleaning rules use."""

    skills: DataFrame
    city_aliases: DataFrame
    city_countries: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Dictionaries":
        return cls(
            load_table(spark, data_dir, SKILL_DICTIONARY),
            load_table(spark, data_dir, CITY_ALIASES),
            load_table(spark, data_dir, CITY_COUNTRIES),
        )


@dataclass
class CleaningReport:
    """Counts gathered while the cleaned postings are written."""

    raw_rows: int = 0
    missing: dict = field(default_factory=dict)
    duplicate_rows: int = 0
    untitled_rows: int = 0
    cleaned_rows: int = 0
    salary_disclosed_pct: float | None = None


def _metrics(step: Observation) -> dict:
    """Counts gathered at a step, zero where there are none: Spark drops a step,
    and its counts with it, once it finds that no rows reach it."""
    try:
        return defaultdict(int, step.get)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "AssertionError":
            raise
        return defaultdict(int)


class _Observed:
    """Observation points along the cleaning plan."""

    def __init__(self):
        self.loaded = Observation("loaded")
        self.deduped = Observation("deduped")
        self.cleaned = Observation("cleaned")

    def report(self) -> CleaningReport:
        loaded, deduped, cleaned = map(_metrics, (self.loaded, self.deduped, self.cleaned))
        raw = loaded["rows"]
        unique = deduped["rows"]
        kept = cleaned["rows"]
        return CleaningReport(
            raw_rows=raw,
            missing={c: loaded[c] for c in RAW_COLUMNS if loaded[c]},
            duplicate_rows=raw - unique,
            untitled_rows=unique - kept,
            cleaned_rows=kept,
            salary_disclosed_pct=(cleaned["salaried"] * 100.0 / kept) if kept else None,
        )


def normalise(deduped: DataFrame, d: Dictionaries) -> DataFrame:
    """Text clean-up, cities and countries, skills, salaries and levels.

    Expects the eleven raw columns with null tokens already read as nulls.
    """
    df = conform_schema(deduped)
    df = ops.clean_text_fields(df)
    df = ops.normalise_locations(df, d.city_aliases, "location", "_city")
    df = ops.infer_country(df, d.city_countries, "_city", "country")
    df = ops.standardise_skills(df, d.skills, "required_skills", "_skills")
    df = ops.parse_salaries(df, "salary", "salary_usd")
    df = ops.band_salaries(df, "salary_usd", "salary_band")
    df = ops.level_experience(df, "experience_level", "_level")
    return df.withColumns(
        {
            "location": F.col("_city"),
            "required_skills": ops.skills_text(F.col("_skills")),
            "experience_level": F.col("_level"),
        }
    ).drop("_city", "_skills", "_level")


def clean(raw: DataFrame, d: Dictionaries, observed: _Observed | None = None) -> DataFrame:
    """Raw scraped postings (any header variants) to cleaned postings.

    Steps, in order: null tokens to nulls, exact deduplication (before any
    cleaning, so rows differing only in spacing survive), header conforming,
    normalisation, dropping untitled rows with default labels, and the
    derived columns.
    """
    loaded = read_raw_postings(conform_schema(raw))
    if observed is not None:
        loaded = loaded.observe(
            observed.loaded,
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS],
        )
    deduped = ops.dedupe(loaded)
    if observed is not None:
        deduped = deduped.observe(observed.deduped, F.count(F.lit(1)).alias("rows"))
    df = ops.derive_columns(ops.handle_missing(normalise(deduped, d)))
    out = df.select(*CLEANED_COLUMNS)
    if observed is not None:
        out = out.observe(
            observed.cleaned,
            F.count(F.lit(1)).alias("rows"),
            F.count("salary_usd").alias("salaried"),
        )
    return out


def clean_postings_job(raw: DataFrame, d: Dictionaries, output_path: str) -> CleaningReport:
    """Clean ``raw``, write the cleaned postings as CSV to ``output_path``
    (overwriting) and return the counts observed during the write.

    De-duplication has dealt the rows by their content; ordering each part as
    well makes a rerun write the same files.
    """
    observed = _Observed()
    write_csv(clean(raw, d, observed).sortWithinPartitions(*CLEANED_COLUMNS), output_path)
    report = observed.report()
    log.info(
        "cleaned postings: %d raw rows, %d duplicates removed, %d untitled rows dropped, "
        "%d written, salary disclosed for %s%%; missing values per column: %s",
        report.raw_rows,
        report.duplicate_rows,
        report.untitled_rows,
        report.cleaned_rows,
        report.salary_disclosed_pct,
        report.missing,
    )
    return report


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned postings read back from CSV: text with null tokens as nulls,
    ``salary_usd`` as double and ``skill_count`` as integer. A malformed
    file is an error, never silently read as nulls."""
    df = read_postings_csv(spark, path, columns=CLEANED_COLUMNS, mode="FAILFAST")
    return df.withColumns(
        {
            "salary_usd": F.col("salary_usd").try_cast("double"),
            "skill_count": F.col("skill_count").try_cast("int"),
        }
    )


# --- entry functions -------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, RAW_POSTINGS)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped postings as text with the null tokens read as nulls."""
    return read_raw_postings(_raw(spark, data_dir))


def _counted(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table of ``job`` and read back, so that the counts observed on the
    way are known and no later reader repeats the work."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def load_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped postings as :func:`read_raw` gives them; logs the missing values of each column."""
    seen = Observation("missing values")
    nulls = [F.count_if(F.col(column).isNull()).alias(column) for column in RAW_COLUMNS]
    loaded = _counted(read_raw(spark, data_dir).observe(seen, *nulls), "read_raw_postings")
    log.info("missing values per column: %s", {column: n for column, n in seen.get.items() if n})
    return loaded


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the scraped postings, as logged on load."""
    return ops.missing_profile(read_raw(spark, data_dir))


def dedupe_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped postings with exact repeats removed; logs how many rows that were."""
    before, after, rows = Observation("raw"), Observation("unique"), F.count(F.lit(1)).alias("rows")
    unique = _counted(ops.dedupe(read_raw(spark, data_dir).observe(before, rows)).observe(after, rows), "dedupe_raw_postings")
    log.info("%d repeated rows removed", before.get["rows"] - after.get["rows"])
    return unique


def conform_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second scraped feed in the eleven canonical columns."""
    return conform_schema(load_table(spark, data_dir, FEED_POSTINGS))


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, company and description with white space collapsed and trimmed."""
    return ops.clean_text_fields(_raw(spark, data_dir)).select(*ops.TEXT_FIELDS)


def normalise_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scraped location and its canonical city."""
    aliases = load_table(spark, data_dir, CITY_ALIASES)
    return ops.normalise_locations(_raw(spark, data_dir).select("location"), aliases)


def infer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scraped location, its canonical city and the city's country."""
    d = Dictionaries.load(spark, data_dir)
    cities = ops.normalise_locations(_raw(spark, data_dir).select("location"), d.city_aliases)
    return ops.infer_country(cities, d.city_countries).select("location", "city", "country")


def standardise_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scraped skills field, its canonical skills and their text form."""
    dictionary = load_table(spark, data_dir, SKILL_DICTIONARY)
    df = ops.standardise_skills(_raw(spark, data_dir).select("required_skills"), dictionary)
    return df.withColumn("skills_text", ops.skills_text(F.col("skills")))


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scraped salary and its annual US dollar figure."""
    return ops.parse_salaries(_raw(spark, data_dir).select("salary"))


def band_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed annual salary and its band."""
    return ops.band_salaries(parse_salaries(spark, data_dir)).select("salary_usd", "salary_band")


def level_from_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experience requirement and its level."""
    return ops.level_experience(_raw(spark, data_dir).select("experience_level"))


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped postings without untitled rows, defaults filled in; logs how many rows were dropped."""
    before, untitled = Observation("cleaned texts"), F.count_if(F.col("job_title") == "").alias("untitled")
    texts = ops.clean_text_fields(read_raw(spark, data_dir)).observe(before, untitled)
    filled = _counted(ops.handle_missing(texts).select(*RAW_COLUMNS), "handle_missing")
    log.info("%d rows without a title dropped", before.get["untitled"])
    return filled


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions cut to 300 characters and the skill count of each posting."""
    df = ops.derive_columns(read_raw(spark, data_dir))
    return df.select("job_description", "required_skills", "skill_count")


def cleaned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the cleaning job over the scraped postings (not written)."""
    return clean(_raw(spark, data_dir), Dictionaries.load(spark, data_dir))


def clean_postings(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The cleaning job: writes the cleaned postings CSV to ``output_path``, replacing what an
    earlier run wrote there, and returns the cleaned rows read back exactly as written. Without
    a path it writes under a fresh run folder. A rerun on the same input writes the same rows
    in the same order."""
    d = Dictionaries.load(spark, data_dir)
    folder = output_path or run_folder(spark, "clean_postings")
    clean_postings_job(_raw(spark, data_dir), d, folder)
    return _typed_cleaned(read_postings_csv(spark, folder, columns=CLEANED_COLUMNS, tokens=False))


def _typed_cleaned(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"salary_usd": F.col("salary_usd").try_cast("double"), "skill_count": F.col("skill_count").try_cast("int")}
    )


def clean_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scraped sources cleaned together, deduplicated across sources;
    written as CSV under a fresh run folder and returned as written."""
    d = Dictionaries.load(spark, data_dir)
    both = conform_schema(_raw(spark, data_dir)).unionByName(conform_feed(spark, data_dir))
    folder = run_folder(spark, "clean_all_sources")
    clean_postings_job(both, d, folder)
    return _typed_cleaned(read_postings_csv(spark, folder, columns=CLEANED_COLUMNS, tokens=False))


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills and cities of both scraped sources that the dictionaries lack, with the postings affected."""
    d = Dictionaries.load(spark, data_dir)
    both = conform_schema(_raw(spark, data_dir)).unionByName(conform_feed(spark, data_dir))
    return ops.dictionary_gaps(ops.dedupe(read_raw_postings(both)), d.skills, d.city_aliases, d.city_countries)


def resolve_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar day on which each scraped posting was posted, from its age when scraped."""
    days = posted_on(F.col("posting_date"), F.col("scraped_date"))
    return read_raw(spark, data_dir).select("posting_date", "scraped_date", days.alias("posted_on"))


def read_cleaned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings written as CSV and read back with typed numbers."""
    d = Dictionaries.load(spark, data_dir)
    folder = run_folder(spark, "read_cleaned_postings")
    clean_postings_job(_raw(spark, data_dir), d, folder)
    return read_cleaned_csv(spark, folder)
