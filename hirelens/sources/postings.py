"""Readers for the three posting sources.

* Scraped postings: every column is text; the CSV null tokens become nulls.
* A second scraped feed with other header names, conformed to the canonical
  eleven columns.
* The stored public postings dataset, with a typed posting time, decoded
  skill lists and NaN salaries turned into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.literals import decode_skill_list
from hirelens.functions.tokens import nullify_tokens

# The canonical scraped-posting columns, in output order.
RAW_COLUMNS = (
    "job_title",
    "company_name",
    "location",
    "salary",
    "required_skills",
    "experience_level",
    "job_description",
    "posting_date",
    "scraped_date",
    "source_url",
    "source_portal",
)

# Header variants that feed each canonical column, matched case-sensitively,
# in order of preference after the canonical name itself.
HEADER_VARIANTS = {
    "job_title": ("Role", "Job Title", "title"),
    "company_name": ("Company Name", "company"),
    "location": ("Location",),
    "salary": ("Salary",),
    "required_skills": ("Key Skill", "skills"),
    "experience_level": ("Experience",),
    "job_description": ("Job Description",),
    "posting_date": ("Posted Date",),
    "scraped_date": ("Extracted Date",),
    "source_url": ("More Detail",),
    "source_portal": (),
}

# Columns of the public dataset, in stored order.
DATASET_COLUMNS = (
    "job_title_short",
    "job_title",
    "job_location",
    "job_via",
    "job_schedule_type",
    "job_work_from_home",
    "job_posted_date",
    "job_no_degree_mention",
    "job_health_insurance",
    "job_country",
    "salary_rate",
    "salary_year_avg",
    "salary_hour_avg",
    "company_name",
    "job_skills",
)

# 'yyyy-MM-dd HH:mm:ss' with a space or a 'T' between date and time.
POSTED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def parse_posted_at(text: Column) -> Column:
    """Posting time without zone; any other text, or an impossible date, is null."""
    return F.when(text.rlike(POSTED_AT_PATTERN), text.try_cast("timestamp_ntz"))


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def read_dataset_postings(df: DataFrame) -> DataFrame:
    """Type the stored dataset: posting time, skill arrays, NaN-free salaries.

    One row per input row; extra columns pass through unchanged.
    """
    replaced = {
        "job_posted_date": parse_posted_at(F.col("job_posted_date").cast("string")),
        "job_skills": decode_skill_list(F.col("job_skills")),
        "salary_year_avg": nan_to_null(F.col("salary_year_avg").cast("double")),
        "salary_hour_avg": nan_to_null(F.col("salary_hour_avg").cast("double")),
    }
    return df.withColumns(replaced)


def read_raw_postings(df: DataFrame) -> DataFrame:
    """Scraped postings as text with the null tokens read as nulls.

    Values are compared exactly, so ``' N/A '`` stays as it is.
    """
    return df.select(*[nullify_tokens(F.col(c).cast("string")).alias(c) for c in RAW_COLUMNS])


def conform_schema(df: DataFrame) -> DataFrame:
    """The eleven canonical columns, in order, from any header variants.

    Each canonical value is the first non-null among the canonical column and
    then its variants. Names are matched exactly, by position, because Spark
    resolves column names without regard to case.
    """
    names = list(df.columns)
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    index = {}
    for i, name in enumerate(names):
        index.setdefault(name, i)

    def source(name: str):
        return F.col(f"_c{index[name]}").cast("string") if name in index else None

    out = []
    for canonical in RAW_COLUMNS:
        sources = [s for s in (source(n) for n in (canonical, *HEADER_VARIANTS[canonical])) if s is not None]
        if not sources:
            value = F.lit(None).cast("string")
        elif len(sources) == 1:
            value = sources[0]
        else:
            value = F.coalesce(*sources)
        out.append(value.alias(canonical))
    return positional.select(*out)


def read_postings_csv(
    spark: SparkSession,
    path: str,
    columns=None,
    tokens: bool = True,
    multiline: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """A postings CSV with a header row, every column read as text.

    ``columns`` names the columns by position (the file's own header names
    are used when None). With ``tokens`` the CSV null tokens become nulls.
    ``multiline`` lets quoted values hold line breaks; such files are read
    whole per file, so turn it off for large single-line exports.
    ``mode="FAILFAST"`` makes a malformed row an error instead of nulls.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        # A quoted empty value is '' and an empty field is null; the null
        # marker is a character that never occurs in text, so '' stays ''.
        .option("nullValue", "\u0000")
        .option("mode", mode)
    )
    if columns is not None:
        schema = ", ".join(f"`{c}` STRING" for c in columns)
        raw = reader.schema(schema).csv(path)
    else:
        raw = reader.csv(path)
    names = list(raw.columns)
    positional = raw.toDF(*[f"_c{i}" for i in range(len(names))])
    out = []
    for i, name in enumerate(names):
        value = F.col(f"_c{i}")
        out.append((nullify_tokens(value) if tokens else value).alias(name))
    return positional.select(*out)
